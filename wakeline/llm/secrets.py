"""Secrets in texts: fixed patterns, and a linear-chain conditional random field.

Patterns find credentials of known form.  The field tags each word as the begin
or inside of a secret or as outside, from its shape, its neighbours and the kind
of text, and so adds secrets that no pattern describes.  It learns from the words
that patterns mark in at most ``TRAIN_TEXTS`` texts, picked by a hash of their ids.

Short words without a digit, an equals sign or a capital inside all look alike.  Far from any other word
their best tag is outside, whatever follows, so Viterbi decoding runs over the
stretches around the other words only; the result is that of the whole text.
"""

from __future__ import annotations

import itertools
import math
import re
import string
from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.corpus import read_corpus

# Patterns with the group that must have the given length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
FOUND_BY_FIELD = "field"
_NAMES = ("passw", "secret", "token", "api")
TRAIN_TEXTS = 3000
BEGIN, INSIDE, OUTSIDE = 0, 1, 2
REACH = 2
STEPS, RATE, PENALTY = 150, 0.3, 1e-3
# What sets a word apart: a digit, an equals sign, a capital after a small letter, or many letters.
_TELLING = re.compile(r"[0-9=]+|[a-z][A-Z]|[^\W\d_]{16,}")
_ALPHABET = string.ascii_letters + string.digits
_EDGES = "\"'`,.;:()[]{}<>|"


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of all pattern matches that are long enough, in code points."""
    spans = []
    lower = text.lower()
    for kind, (pattern, group, least) in PATTERNS.items():
        if (kind == "assign" and not any(x in lower for x in _NAMES)) or (kind == "access" and "AKIA" not in text):
            continue
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    order = [*PATTERNS, FOUND_BY_FIELD]
    return sorted(spans, key=lambda s: (s[0], order.index(s[1])))


def _shape(word: str) -> list[str]:
    """Features of a single word."""
    core = word.strip(_EDGES)
    if not _TELLING.search(word):
        lower = core.lower()
        return ["named"] if any(x in lower for x in _NAMES) or lower.endswith("key") else ["plain"]
    kinds = f"{int(any('A' <= c <= 'Z' for c in core))}{int(any('a' <= c <= 'z' for c in core))}{int(any(not c.isalnum() for c in core))}"
    digits, turns = sum(c.isdigit() for c in core), sum(a.islower() and b.isupper() for a, b in zip(core, core[1:]))
    counts = Counter(core)
    bits = -sum(n / len(core) * math.log2(n / len(core)) for n in counts.values()) if core else 0.0
    return [f"length {min(len(core) // 4, 12)}", f"kinds {kinds}", f"digits {4 * digits // max(1, len(core))}", f"bits {int(2 * bits)}", f"ascii {core.isascii()}", f"kinds {kinds} turns {8 * turns // max(1, len(core))}",
            f"long mix {len(core) >= 16 and bits > 3.2 and '@' not in core and '//' not in core}", f"ends {word[-1] in '=:'}", f"mail or link {'@' in core or '//' in core}"]


class Stretch:
    """Neighbouring words that are decoded together: their places in the text and their features."""

    def __init__(self, text: str, places: list[tuple[int, int]], kind: str):
        shapes = [_shape(text[a:b]) for a, b in places]
        around = lambda k, side: [f"{side} {x}" for x in (shapes[k] if 0 <= k < len(shapes) else ["plain"])]
        self.places = places
        self.features = [[*s, *around(k - 1, "before"), *around(k - 2, "two before"), *around(k + 1, "after"), kind] for k, s in enumerate(shapes)]


def _word_end(text: str, at: int, step: int) -> int:
    """The border of the word at ``at``, going left or right."""
    while 0 <= at < len(text) and not text[at].isspace():
        at += step
    return at


def _next_word(text: str, at: int, step: int) -> tuple[int, int] | None:
    """The nearest word before or after the space at ``at``."""
    while 0 <= at < len(text) and text[at].isspace():
        at += step
    if not 0 <= at < len(text):
        return None
    other = _word_end(text, at, step)
    return (other + 1, at + 1) if step < 0 else (at, other)


def stretches(text: str) -> list[Stretch]:
    """The stretches of words around the telling ones."""
    told: list[tuple[int, int]] = []
    for m in _TELLING.finditer(text):
        if not told or m.start() >= told[-1][1]:
            told.append((_word_end(text, m.start(), -1) + 1, _word_end(text, m.end() - 1, 1)))
    if not told:
        return []
    marks = sum(text.count(c) for c in "={};")
    kind = f"marks {min(4, int(400 * marks / len(text)))}"
    runs: list[list[tuple[int, int]]] = []
    for word in told:
        before: list[tuple[int, int]] = []
        at = word[0] - 1
        while len(before) < 2 * REACH and (found := _next_word(text, at, -1)):
            if runs and found[0] <= runs[-1][-1][0]:
                break
            before.append(found)
            at = found[0] - 1
        if runs and len(before) < 2 * REACH and (not before or before[-1][0] > runs[-1][0][0]):
            runs[-1] += [*before[::-1], word]
        else:
            runs.append([*before[:REACH][::-1], word])
    for run in runs:
        for _ in range(REACH):
            if found := _next_word(text, run[-1][1], 1):
                run.append(found)
    return [Stretch(text, run, kind) for run in runs]


class SecretField:
    """Weights of the field: one row of tag weights per feature, and the weights of tag pairs."""

    def __init__(self, features: list[str]):
        self.index = {x: i for i, x in enumerate(features)}
        self.weights = np.zeros((len(features) + 1, 3))
        self.pairs = np.zeros((3, 3))
        self.pairs[OUTSIDE, INSIDE] = -1e4

    def _emissions(self, runs: list[Stretch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tag scores per run and word, whether a word is there, and its features as (run, word, feature) rows."""
        size = max(len(r.places) for r in runs)
        at = np.array([(i, t, self.index.get(x, len(self.index))) for i, r in enumerate(runs) for t, fs in enumerate(r.features) for x in fs])
        scores, there = np.zeros((len(runs), size, 3)), np.zeros((len(runs), size), bool)
        np.add.at(scores, (at[:, 0], at[:, 1]), self.weights[at[:, 2]])
        there[at[:, 0], at[:, 1]] = True
        scores[~there] = [-1e4, -1e4, 0]
        return scores, there, at

    def decode(self, runs: list[Stretch]) -> list[np.ndarray]:
        """The best tags of each run by Viterbi's algorithm; before and after a run all words are outside."""
        out: list[np.ndarray] = [np.empty(0)] * len(runs)
        by_size = sorted(range(len(runs)), key=lambda i: len(runs[i].places))
        for start in range(0, len(runs), 1000):
            part = by_size[start:start + 1000]
            scores, _, _ = self._emissions([runs[i] for i in part])
            best, back = self.pairs[OUTSIDE] + scores[:, 0], []
            for t in range(1, scores.shape[1]):
                ways = best[:, :, None] + self.pairs
                back.append(ways.argmax(axis=1))
                best = ways.max(axis=1) + scores[:, t]
            tags = [(best + self.pairs[:, OUTSIDE]).argmax(axis=1)]
            for step in reversed(back):
                tags.append(step[np.arange(len(part)), tags[-1]])
            for i, row in zip(part, np.array(tags[::-1]).T):
                out[i] = row[:len(runs[i].places)]
        return out

    def gradient(self, runs: list[Stretch], tags: list[list[int]]) -> tuple[float, np.ndarray, np.ndarray]:
        """Log likelihood of the tags, and its derivatives by the weights of features and of pairs."""
        scores, there, at = self._emissions(runs)
        n, size, _ = scores.shape
        truth = np.full((n, size), OUTSIDE)
        for i, row in enumerate(tags):
            truth[i, :len(row)] = row
        total = lambda x, axis: np.log(np.exp(x - x.max(axis=axis, keepdims=True)).sum(axis=axis)) + x.max(axis=axis)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = self.pairs[OUTSIDE] + scores[:, 0]
        for t in range(1, size):
            ahead[:, t] = total(ahead[:, t - 1, :, None] + self.pairs, 1) + scores[:, t]
        behind[:, -1] = self.pairs[:, OUTSIDE]
        for t in range(size - 2, -1, -1):
            behind[:, t] = total(self.pairs[None] + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
        whole = total(ahead[:, -1] + behind[:, -1], 1)
        odds = np.exp(ahead + behind - whole[:, None, None])
        error = np.eye(3)[truth] - odds
        by_feature = np.zeros_like(self.weights)
        np.add.at(by_feature, at[:, 2], error[at[:, 0], at[:, 1]])
        padded = np.concatenate([np.full((n, 1), OUTSIDE), truth, np.full((n, 1), OUTSIDE)], axis=1)
        by_pair = np.zeros((3, 3))
        np.add.at(by_pair, (padded[:, :-1], padded[:, 1:]), 1)
        by_pair[OUTSIDE] -= odds[:, 0].sum(axis=0)
        by_pair[:, OUTSIDE] -= odds[:, -1].sum(axis=0)
        for t in range(1, size):
            joint = ahead[:, t - 1, :, None] + self.pairs + (scores[:, t] + behind[:, t])[:, None] - whole[:, None, None]
            by_pair -= np.exp(joint).sum(axis=0)
        of_truth = np.take_along_axis(scores, truth[:, :, None], 2).sum() + self.pairs[padded[:, :-1], padded[:, 1:]].sum()
        return of_truth - whole.sum(), by_feature, by_pair

    def spans(self, texts: list[str]) -> list[list[tuple[int, str, int]]]:
        """Per text the secrets that patterns or the field find; the field's ones overlap no pattern match."""
        found, runs, owner = [pattern_spans(t) for t in texts], [], []
        for k, text in enumerate(texts):
            own = stretches(text)
            runs += own
            owner += [k] * len(own)
        for k, run, tags in zip(owner, runs, self.decode(runs) if runs else []):
            text, secrets = texts[k], []
            for (a, b), tag in zip(run.places, tags):
                if tag == BEGIN or (tag == INSIDE and not secrets):
                    secrets.append([a, b])
                elif tag == INSIDE:
                    secrets[-1][1] = b
            for a, b in secrets:
                while a < b and text[a] in _EDGES:
                    a += 1
                while a < b and text[b - 1] in _EDGES:
                    b -= 1
                if a < b and not any(a < end and start < b for start, _, end in found[k]):
                    found[k].append((a, FOUND_BY_FIELD, b))
        return [sorted(f, key=lambda s: (s[0], s[1] == FOUND_BY_FIELD)) if any(s[1] == FOUND_BY_FIELD for s in f) else f for f in found]


def _retold(text: str, marked: list[tuple[int, int]], draw: Callable[[int], str], lead: str | None = None) -> tuple[str, list[tuple[int, int]]]:
    """``text`` with drawn secrets in place of the marked ones, and where these are.

    ``lead``, if given, replaces the name of a secret and the signs after it; it may hold the name.
    """
    out, spans, at = "", [], 0
    for start, end in marked:
        if start < at:
            continue
        value = re.split(r"[^A-Za-z0-9+/_.-]", text[start:end])[-1]
        before = text[start:end - len(value)]
        name = re.match("[A-Za-z_]+", before)
        out += text[at:start]
        spans.append((len(out), len(out)))
        out += (before if lead is None or not name else lead.format(name[0])) + draw(len(value))
        spans[-1] = (spans[-1][0], len(out))
        at = end
    return out + text[at:], spans


def fit(texts: list[str]) -> SecretField:
    """A field that learns the words marked by the patterns.

    Texts with secrets come again with others in their place, so the field learns more
    than the alphabets and signs of the patterns: letters of both cases and digits, letters
    only, and words of the text written together.
    """
    runs, tags, random = [], [], np.random.default_rng(11)

    def learn(text: str, marked: list[tuple[int, int]], every: bool = True, secret: bool = True) -> None:
        for run in stretches(text):
            row: list[int] = []
            for a, b in run.places:
                inside = any(a < end and start < b for start, end in marked) and _shape(text[a:b])[0] not in ("plain", "named") and b - a > 3
                row.append((INSIDE if row and row[-1] != OUTSIDE else BEGIN) if inside else OUTSIDE)
            if every or BEGIN in row:
                runs.append(run)
                tags.append(row if secret else [OUTSIDE] * len(row))

    drawn = lambda letters: lambda size: "".join(random.choice(list(letters), size))
    for text in texts:
        marked = [(start, end) for start, _, end in pattern_spans(text)]
        learn(text, marked)
        if marked:
            words = re.findall("[a-z]{3,9}", text) or ["word"]
            learn(*_retold(text, marked, drawn(_ALPHABET)))
            for lead in (None, "{} is ", ""):
                learn(*_retold(text, marked, lambda _: drawn(string.ascii_letters)(random.integers(16, 41)), lead), every=False)
            # Words written together are secrets only where they are called so.
            for lead, case in itertools.product((None, "{} is ", ""), (str, str.capitalize)):
                learn(*_retold(text, marked, lambda _: case("".join(random.choice(words, random.integers(3, 7)))), lead), every=False, secret=lead != "")
    field = SecretField(sorted({x for r in runs for fs in r.features for x in fs}))
    speeds = [np.zeros_like(field.weights), np.zeros((3, 3))]
    for _ in range(STEPS if runs else 0):
        _, by_feature, by_pair = field.gradient(runs, tags)
        for weights, grad, speed in zip((field.weights, field.pairs), (by_feature, by_pair), speeds):
            grad = grad / len(runs) - PENALTY * np.where(weights > -1e3, weights, 0)
            speed += grad * grad
            weights += RATE * grad / (np.sqrt(speed) + 1e-8)
        field.pairs[OUTSIDE, INSIDE] = -1e4
    # Plain words between plain words are outside by more than any pair of tags can outweigh.
    usual = [field.index[x] for x in ("plain", "before plain", "two before plain", "after plain") if x in field.index]
    swing = field.pairs[field.pairs > -1e3]
    short = 2 * (swing.max() - swing.min()) + 1 - (field.weights[usual].sum(axis=0)[OUTSIDE] - field.weights[usual].sum(axis=0)[:OUTSIDE].max())
    if short > 0 and "plain" in field.index:
        field.weights[field.index["plain"], OUTSIDE] += short
    return field


def train_field(docs: DataFrame) -> SecretField:
    """A field from a bounded sample of ``docs`` (doc_id, text)."""
    # At most TRAIN_TEXTS ids, so they are safe to broadcast and their texts to collect.
    chosen = docs.where(F.col("text").isNotNull()).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_TEXTS)
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    return fit([r.text for r in sorted(rows)[:2 * TRAIN_TEXTS]])


def with_secrets(docs: DataFrame, field: SecretField) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end of every secret of the whole text, by start.

    Positions are code points, ends exclusive.  Null and empty texts have none.
    A column ``secrets`` is replaced.
    """
    def find(texts: pd.Series) -> pd.Series:
        out: list[list[dict]] = []
        for start in range(0, len(texts), 500):
            found = field.spans([t or "" for t in texts.iloc[start:start + 500]])
            out += [[{"kind": kind, "start": a, "end": b} for a, kind, b in spans] for spans in found]
        return pd.Series(out, dtype="object")

    return docs.withColumn("secrets", F.pandas_udf(find, "array<struct<kind string, start long, end long>>")("text"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: how many of each pattern, a digest of those, and all of them."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != FOUND_BY_FIELD)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return with_secrets(docs, train_field(docs)).select(
        "doc_id", *map(count, PATTERNS), F.sha2(named(base).cast("binary"), 256).alias("base_sha256"), named(F.col("secrets")).alias("spans"))
