"""Toxicity of texts by a small recurrent network over words and characters.

Words carry learned vectors for the word itself and for the character grams at
their start and end, so an insult is recognised in its other forms too.  A
bidirectional gated recurrent network reads overlapping windows of words,
attention pools its states, and the most toxic window decides the text.  The
vocabulary holds the words and grams that labelled texts show to matter; every
other word has the zero vector, so windows without any of them share one score.

Training runs on Spark's driver over at most ``TRAIN_TOXIC`` + ``TRAIN_CLEAN``
labelled texts, picked by a hash of their ids; the longest of them are left out if
they exceed ``TRAIN_CHARACTERS`` together.  Scoring is distributed and covers all
texts, whole.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from math import log
from zlib import crc32

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.corpus import held_out_fold, read_corpus

TRAIN_TOXIC, TRAIN_CLEAN = 800, 1500
TRAIN_CHARACTERS = 50_000_000
GRAM_LENGTHS = (4, 5, 6)
WINDOW, STRIDE = 128, 64
INPUTS, HIDDEN, ATTENTION = 8, 8, 8
EPOCHS, BATCH, RATE = 20, 128, 0.02
_TERM = re.compile(r"\w+")


def _marked(word: str) -> set[str]:
    """The word between marks, and the character grams at its start and end with the mark of that side."""
    return {f"<{word}>"} | {f"<{word[:n]}" for n in GRAM_LENGTHS if len(word) > n} | {f"{word[-n:]}>" for n in GRAM_LENGTHS if len(word) > n}


def _one_of_each_copy(texts: list[str]) -> list[str]:
    """Texts without exact and most near copies: those share the smallest or largest hash of their three-word runs."""
    for best in (min, max):
        kept: dict[int, str] = {}
        for text in texts:
            words = _TERM.findall(text)
            kept.setdefault(best(crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))), text)
        texts = list(kept.values())
    return texts


def choose_vocabulary(toxic: list[str], clean: list[str]) -> dict[str, float]:
    """All words and grams with clear evidence for toxic texts, strongest first, with their log odds.

    An entry may tell by being there or by coming twice or more.  The evidence is
    a likelihood ratio, and must be larger than chance would give to the best of
    as many entries, so few labelled texts admit few entries.
    """
    seen: list[Counter] = [Counter(), Counter()]
    for label, texts in enumerate((clean, toxic)):
        for text in texts:
            times: Counter = Counter()
            for word, n in Counter(_TERM.findall(text)).items():
                for x in _marked(word):
                    times[x] += n
            seen[label].update((x, least) for x, n in times.items() for least in (1, 2) if n >= least)
    share = len(toxic) / max(1, len(toxic) + len(clean))
    least = log(max(2, sum(n > 1 for n in seen[1].values())))
    evidence, odds = {}, {}
    for (x, times), n in seen[1].items():
        other = seen[0][x, times]
        if n > 1 and n > 2 * share * (n + other):
            ratio = n * log(n / (share * (n + other))) + (other * log(other / ((1 - share) * (n + other))) if other else 0)
            if ratio > max(least, evidence.get(x, 0)):
                evidence[x] = ratio
                odds[x] = log((n + 0.5) / (len(toxic) + 1)) - log((other + 0.5) / (len(clean) + 1))
    return {x: odds[x] for x in sorted(evidence, key=lambda x: (-evidence[x], x))}


class ToxicityModel:
    """The vocabulary and weights of the network; small enough to travel with each task."""

    def __init__(self, vocabulary: dict[str, float], seed: int = 3):
        random = np.random.default_rng(seed)
        self.entries = list(vocabulary)
        self.index = {x: i for i, x in enumerate(self.entries)}
        self.scale, self.shift = 1.0, 0.0
        small = lambda *shape: random.normal(size=shape) * 0.3
        self.weights = {"embed": small(len(vocabulary), INPUTS) * 0.3, "attend": small(2 * HIDDEN, ATTENTION), "focus": small(ATTENTION),
                        "out": small(2 * HIDDEN), "bias": np.zeros(1)}
        self.weights["embed"][:, 0] = list(vocabulary.values())
        for way in "fb":
            self.weights |= {f"in_{way}": small(INPUTS, 3 * HIDDEN), f"state_{way}": small(HIDDEN, 3 * HIDDEN), f"base_{way}": np.zeros(3 * HIDDEN)}
        self._automaton = None

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def found(self, text: str) -> list[tuple[int, int]]:
        """Pairs of word position and vocabulary entry, for each entry that a word of ``text`` carries."""
        if not self.entries:
            return []
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            same: dict[str, list[int]] = {}
            for x, i in self.index.items():
                same.setdefault(x.strip("<>"), []).append(i)
            for x, entries in same.items():
                self._automaton.add_word(x, (len(x), entries))
            self._automaton.make_automaton()
        lower, hits = text.lower(), []
        is_word = lambda at: 0 <= at < len(lower) and (lower[at].isalnum() or lower[at] == "_")
        for end, (length, entries) in self._automaton.iter(lower):
            first, last = not is_word(end - length), not is_word(end + 1)
            for i in entries:
                x = self.entries[i]
                if (first or x[0] != "<") and (last or x[-1] != ">") and not (first and last and (x[0] != "<" or x[-1] != ">")):
                    hits.append((end, i))
        if hits:
            starts = [m.start() for m in _TERM.finditer(lower)]
            hits = [(bisect_right(starts, end) - 1, i) for end, i in hits]
        return hits

    def windows(self, hits: list[tuple[int, int]]) -> dict[int, list[tuple[int, int]]]:
        """The overlapping windows that hold a vocabulary entry: window number to (place in it, entry)."""
        out: dict[int, list[tuple[int, int]]] = {}
        for at, i in hits:
            for n in range(max(0, (at - WINDOW) // STRIDE + 1), at // STRIDE + 1):
                out.setdefault(n, []).append((at - n * STRIDE, i))
        return out

    def _inputs(self, windows: list[list[tuple[int, int]]]) -> tuple[np.ndarray, np.ndarray]:
        places = np.array([(t, b, i) for b, w in enumerate(windows) for t, i in w], dtype="int64").reshape(-1, 3)
        x = np.zeros((WINDOW, len(windows), INPUTS))
        if len(places):
            np.add.at(x, (places[:, 0], places[:, 1]), self.weights["embed"][places[:, 2]])
        return x, places

    def _run(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        w, h, states, steps = self.weights, np.zeros((x.shape[1], HIDDEN)), np.zeros((WINDOW, x.shape[1], HIDDEN)), []
        given = x @ w[f"in_{way}"] + w[f"base_{way}"]
        for t in range(WINDOW) if way == "f" else range(WINDOW - 1, -1, -1):
            own = h @ w[f"state_{way}"]
            gates = 1 / (1 + np.exp(-(given[t, :, :2 * HIDDEN] + own[:, :2 * HIDDEN])))
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[t, :, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
            steps.append((t, h, keep, reset, new, own[:, 2 * HIDDEN:]))
            h = keep * h + (1 - keep) * new
            states[t] = h
        return states, steps

    def logits(self, windows: list[list[tuple[int, int]]], cache: dict | None = None) -> np.ndarray:
        w = self.weights
        x, places = self._inputs(windows)
        (forth, steps_f), (back, steps_b) = self._run(x, "f"), self._run(x, "b")
        states = np.concatenate([forth, back], axis=2)
        looked = np.tanh(states @ w["attend"])
        share = np.exp(looked @ w["focus"])
        share /= share.sum(axis=0)
        pooled = (share[:, :, None] * states).sum(axis=0)
        if cache is not None:
            cache |= {"x": x, "places": places, "f": steps_f, "b": steps_b, "states": states, "looked": looked, "share": share, "pooled": pooled}
        return pooled @ w["out"] + w["bias"][0]

    def gradients(self, cache: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of all weights for the given derivative of the loss by the logits."""
        w, states, looked, share = self.weights, cache["states"], cache["looked"], cache["share"]
        grads = {"out": cache["pooled"].T @ error, "bias": np.array([error.sum()])}
        pooled = error[:, None] * w["out"]
        by_share = (states * pooled).sum(axis=2)
        by_focus = share * (by_share - (share * by_share).sum(axis=0))
        grads["focus"] = np.einsum("tbk,tb->k", looked, by_focus)
        by_looked = by_focus[:, :, None] * w["focus"] * (1 - looked**2)
        grads["attend"] = np.einsum("tbh,tbk->hk", states, by_looked)
        by_states = share[:, :, None] * pooled + by_looked @ w["attend"].T
        by_x = np.zeros_like(cache["x"])
        for way, part in (("f", by_states[:, :, :HIDDEN]), ("b", by_states[:, :, HIDDEN:])):
            carried, total = np.zeros_like(part[0]), {k: np.zeros_like(w[f"{k}_{way}"]) for k in ("in", "state", "base")}
            for t, h, keep, reset, new, own in reversed(cache[way]):
                g = carried + part[t]
                by_new = g * (1 - keep) * (1 - new**2)
                by_keep = g * (h - new) * keep * (1 - keep)
                by_reset = by_new * own * reset * (1 - reset)
                given = np.concatenate([by_keep, by_reset, by_new], axis=1)
                inner = np.concatenate([by_keep, by_reset, by_new * reset], axis=1)
                total["in"] += cache["x"][t].T @ given
                total["base"] += given.sum(axis=0)
                total["state"] += h.T @ inner
                by_x[t] += given @ w[f"in_{way}"].T
                carried = g * keep + inner @ w[f"state_{way}"].T
            grads |= {f"{k}_{way}": v for k, v in total.items()}
        grads["embed"] = np.zeros_like(w["embed"])
        at = cache["places"]
        np.add.at(grads["embed"], at[:, 2], by_x[at[:, 0], at[:, 1]])
        return grads

    def text_logit(self, text: str | None) -> float:
        """The highest logit of all overlapping windows; windows without vocabulary, and empty texts, count as one plain window."""
        return float(self.logits([[], *self.windows(self.found(text or "")).values()]).max())

    def scores(self, texts: pd.Series) -> pd.Series:
        """Scores from 0 to 1 for a batch of texts."""
        owner, windows = [], []
        best = np.full(len(texts), self.logits([[]])[0])

        def settle() -> None:
            if windows:
                np.maximum.at(best, owner, self.logits(windows))
                owner.clear()
                windows.clear()

        for n, text in enumerate(texts):
            for window in self.windows(self.found(text or "")).values():
                owner.append(n)
                windows.append(window)
            if len(windows) >= 512:
                settle()
        settle()
        return pd.Series(1 / (1 + np.exp(-(self.scale * best + self.shift))))


def _adam(weights: dict, moments: dict, grads: dict, step: int, rate: float) -> None:
    for k, g in grads.items():
        m, v = moments.setdefault(k, [np.zeros_like(g), np.zeros_like(g)])
        m += 0.1 * (g - m)
        v += 0.01 * (g * g - v)
        weights[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def fit(toxic: list[str], clean: list[str], seed: int = 3) -> ToxicityModel:
    """A model from labelled texts.

    Of a toxic text the window with most evidence counts as toxic, of a clean text the two
    with most evidence count as clean.
    """
    toxic, clean = ([*_one_of_each_copy([t.lower() for t in texts])] for texts in (toxic, clean))
    model = ToxicityModel(odds := choose_vocabulary(toxic, clean), seed)
    weight = list(odds.values())
    bad = [max(w.values(), key=lambda hits: sum(weight[i] for _, i in hits)) for t in toxic if (w := model.windows(model.found(t)))]
    good = [hits for t in clean for hits in sorted(model.windows(model.found(t)).values(), key=lambda hits: -sum(weight[i] for _, i in hits))[:2]]
    good += [[]] * max(1, len(bad) // 4)
    windows, labels = bad + good, np.array([1.0] * len(bad) + [0.0] * len(good))
    balance = np.where(labels == 1, 0.5 / max(1, len(bad)), 0.5 / len(good)) * len(labels)
    random, moments, step = np.random.default_rng(seed), {}, 0
    for epoch in range(EPOCHS if bad else 0):
        order = random.permutation(len(windows))
        for start in range(0, len(order), BATCH):
            part, cache = order[start:start + BATCH], {}
            logits = model.logits([windows[i] for i in part], cache)
            error = (1 / (1 + np.exp(-logits)) - labels[part]) * balance[part] / len(part)
            step += 1
            _adam(model.weights, moments, model.gradients(cache, error), step, RATE * (1 - epoch / EPOCHS))
    # The most toxic window of a text is a maximum over many, so the border lies between the texts, not the windows.
    values = np.array([model.text_logit(t) for t in toxic + clean] or [0.0])
    truth = np.array([1] * len(toxic) + [0] * len(clean) or [0])
    cuts = np.unique(values)
    middles = np.concatenate([(cuts[1:] + cuts[:-1]) / 2, [cuts[-1] + 1]])
    wrong = [((values >= c) != truth).sum() for c in middles]
    level = np.median(middles[np.array(wrong) == min(wrong)])
    model.shift = -float(level)
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from documents outside the held-out fold that ``labels`` marks; without such rows it calls nothing toxic."""
    marked = labels.where(held_out_fold() != 0).select("doc_id", "toxic").distinct()
    # One text per id, so that repeated ids do not bring more than ``most`` texts to the driver.
    usable = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    so_far = F.sum(F.length("text").cast("long")).over(Window.orderBy(F.length("text"), "doc_id"))
    texts = {}
    for label, most in ((1, TRAIN_TOXIC), (0, TRAIN_CLEAN)):
        # At most ``most`` ids, so they are safe to broadcast and their texts to collect.
        chosen = F.broadcast(marked.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id"))
        found = usable.join(chosen, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
        bounded = found.withColumn("__so_far", so_far).where(F.col("__so_far") <= TRAIN_CHARACTERS).select("doc_id", "text")
        texts[label] = [r.text for r in sorted(bounded.collect())]
    return fit(texts[1], texts[0])


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text from 0 to 1; null and empty texts get the score of plain words."""
    score = F.pandas_udf(lambda texts: model.scores(texts), "double")
    return docs.withColumn(column, score("text"))


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` with a score below one half, columns unchanged."""
    return with_toxicity(docs, model, "__toxicity").where(F.col("__toxicity") < 0.5).select(*docs.columns)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out fold."""
    docs = read_corpus(spark, tables_dir, "documents")
    model = train_toxicity(docs, read_corpus(spark, tables_dir, "labels"))
    scored = with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (held_out_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
