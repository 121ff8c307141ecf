"""Probabilities of texts under a hierarchical Pitman-Yor language model.

The word before sets the context.  Each word is thus a restaurant whose customers are
the words that followed it in training; the end of a text stands before its first word.
All contexts share one parent restaurant of words, whose customers are the tables of the
contexts.  Tables are drawn by Gibbs sampling given the parent's probabilities, and the
predictive probabilities of several draws are averaged.  The parent keeps a share of
probability for unseen words, which count as one outcome.

All occurrences of a word meet in one part, where its tables are drawn and its
occurrences scored.  What a context holds is spread over the parts of the words that
followed it: each part sends its share to the part of the context's own word, which
answers with the sum.  The most frequent words would overload a part.  Pairs of them are
counted before and scored where the texts are, and a pair of a frequent word after
another one goes to the part of the other one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wakeline.llm.corpus import held_out_fold, read_corpus, text_or_empty
from wakeline.session import checkpoint_root

# Frequent words are looked for in this many texts; each must be one of so many words there.
SAMPLE_TEXTS, FREQUENT = 2000, 2000
# Contexts that a task counts in a table: the most frequent words, and one for all other words, which are counted in parts.
CONTEXTS = 256
DISCOUNT, STRENGTH = 0.75, 1.0
DRAWS, SWEEPS = 2, 2
# Characters of text per part; the pairs of a part are held by one task at a time.
PART_CHARACTERS = 25_000_000
_END = b"\n"
# Codes from here on are hashes of words, those below are places among the frequent words.
_RARE = np.uint64(1 << 63)
# In a dealt pair: the other word is not frequent, and the word of the part comes first.
_OTHER, _FIRST = CONTEXTS - 1, 1 << 15


class Vocabulary(dict):
    """The code of any word: its place if it is one of the ``frequent`` words, or else its hash."""

    def __init__(self, frequent: list[bytes]):
        super().__init__()
        self.frequent = frequent
        self.places = {word: i for i, word in enumerate(frequent)}

    def __reduce__(self):
        return Vocabulary, (self.frequent,)

    def __missing__(self, word: bytes) -> int:
        place = self.places.get(word)
        code = self[word] = xxh3_64_intdigest(word) | int(_RARE) if place is None else place
        return code

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the words and the end of the text, and of what stands before each."""
        words = [*text.encode("utf-8", "surrogatepass").lower().split(), _END]
        if len(self) > 1_000_000:
            self.clear()
        codes = np.fromiter(map(self.__getitem__, words), "uint64", len(words))
        return codes, np.roll(codes, 1)


def _drawn_tables(random: np.random.Generator, customers: np.ndarray, opening: np.ndarray) -> np.ndarray:
    """Tables of each dish after its customers have come, in blocks that double.

    ``opening`` is the weight of a new table for the dish, against one less the
    discount for each table per customer already seated.
    """
    tables, seated = np.ones(len(customers)), np.ones(len(customers))
    while len(left := np.flatnonzero(seated < customers)):
        block = np.minimum(seated[left], customers[left] - seated[left])
        chance = opening[left] / (np.maximum(seated[left] - DISCOUNT * tables[left], 1e-9) + opening[left])
        tables[left] += random.binomial(block.astype("int64"), chance)
        seated[left] += block
    return tables


@dataclass
class Seating:
    """Tables of some words, drawn ``DRAWS`` times, from how often each word came in each context.

    ``word_counts`` says how often each word came in all, if some of its contexts are elsewhere.
    """

    word: np.ndarray
    context: np.ndarray
    customers: np.ndarray
    context_sizes: np.ndarray
    word_counts: np.ndarray | None = None

    def __post_init__(self):
        random = np.random.default_rng(len(self.customers))
        total = max(1, self.context_sizes.sum())
        here = np.bincount(self.word, self.customers, 0 if self.word_counts is None else len(self.word_counts))
        counts = here if self.word_counts is None else self.word_counts
        self.words, whole = len(counts), counts / np.maximum(here, 1)
        self.tables, self.parent_tables = [], []
        for _ in range(DRAWS):
            parent, ratio = counts / total, 0.5
            for _ in range(SWEEPS):
                opening = (STRENGTH + DISCOUNT * ratio * self.context_sizes[self.context]) * parent[self.word]
                tables = _drawn_tables(random, self.customers, opening)
                guests = np.bincount(self.word, tables, self.words)
                ratio = tables.sum() / max(1, self.customers.sum())
                # A table of the parent serves a new word, so each word has one there.
                parent = np.maximum(guests * whole - DISCOUNT, 0.1) / (STRENGTH + ratio * total)
            self.tables.append(tables)
            self.parent_tables.append(guests)

    def totals(self) -> np.ndarray:
        """Per draw the tables in each context, and the words."""
        return np.array([[*np.bincount(self.context, t, len(self.context_sizes)), self.words] for t in self.tables])

    def log_weights(self, model: Model):
        """Like ``log_probabilities``, but not yet divided by what all words weigh in the context."""
        draws = []
        for draw, (tables, guests) in enumerate(zip(self.tables, self.parent_tables)):
            all_tables, words = model.totals[draw, :-1], model.totals[draw, -1]
            parent = np.r_[guests - DISCOUNT, STRENGTH + DISCOUNT * words] / (STRENGTH + all_tables.sum())
            draws.append((np.r_[self.customers - DISCOUNT * tables, 0], parent, STRENGTH + DISCOUNT * all_tables))

        def of(word: np.ndarray, context: np.ndarray, cell: np.ndarray) -> np.ndarray:
            return np.log10(sum(own[cell] + opening[context] * parent[word] for own, parent, opening in draws) / DRAWS)

        return of

    def log_probabilities(self, model: Model):
        """A function from words, contexts and cells to log10 of the averaged predictive probability.

        A word is -1 if unseen, a cell -1 if the word is unseen in the context.
        """
        weights = self.log_weights(model)
        return lambda word, context, cell: weights(word, context, cell) - np.log10(STRENGTH + self.context_sizes[context])


@dataclass
class Model:
    """What scoring needs besides the counts of the words themselves."""

    totals: np.ndarray
    tokens: int
    distinct: int

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Log10 probability of tokens by their counts alone, half a count added to each."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))


def _frequent_words(docs: DataFrame) -> list[bytes]:
    """The end of a text and the words that make up more than one in ``FREQUENT`` of a bounded sample, most frequent first.

    They only decide where a word is counted, not what is counted.
    """
    ids = docs.select("row").distinct().orderBy("row").limit(SAMPLE_TEXTS)
    counts: Counter = Counter()
    for r in docs.join(F.broadcast(ids), "row").select("text").limit(2 * SAMPLE_TEXTS).collect():
        counts.update(r.text.encode("utf-8", "surrogatepass").lower().split())
    least = sum(counts.values()) / FREQUENT
    return [_END, *(w for w, n in sorted(counts.items(), key=lambda x: (-x[1], x[0])) if n > least and n > 1)][:_OTHER]


_DEALT = "part int, chunk long, rows binary, held binary, codes binary, news binary, others binary, far binary, owners binary"


def _parts_of(codes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each word that is not frequent; it grows with the code."""
    return ((codes >> np.uint64(31) & np.uint64(0xFFFFFFFF)) * np.uint64(parts) >> np.uint64(32)).astype("int64")


def _cuts(codes: np.ndarray, parts: int) -> list[tuple[int, int, int]]:
    """The parts of sorted codes, each with the range of its codes."""
    ends = np.searchsorted(_parts_of(codes, parts), np.arange(parts + 1))
    return [(p, a, b) for p, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b > a]


def _deal(vocabulary: Vocabulary, parts: int):
    """A function that deals all pairs of a word and the one before it to ``parts``, but for pairs of frequent words.

    A pair goes to the part of its word, or if that is frequent, of the word before.
    Each task gives as part -1 how often frequent words followed each other in
    training texts, with all other words as one.
    """
    size = len(vocabulary.frequent) + 1

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(size * size, "int64")
        for batch in batches:
            for start in range(0, len(batch), 4000):
                rows = batch.iloc[start:start + 4000]
                names, held = rows.row.to_numpy("int64"), rows.held_out.to_numpy(bool)
                pairs = [vocabulary.tokens(text) for text in rows.text]
                owners = np.repeat(np.arange(len(rows), dtype="uint16"), [len(words) for words, _ in pairs])
                words, before = (np.concatenate(x) for x in zip(*pairs))
                place, place_before = (np.minimum(x, size - 1).astype("int64") for x in (words, before))
                table += np.bincount((place * size + place_before)[~held[owners]], minlength=size * size)
                first = place < size - 1
                home, other = np.where(first, before, words), np.where(first, words, before)
                order = np.flatnonzero(home >= _RARE)
                order = order[np.argsort(home[order])]
                home, other, owners, first = home[order], other[order], owners[order], first[order]
                out = []
                for p, a, b in _cuts(home, parts):
                    new = np.diff(home[a:b], prepend=np.uint64(0)) > 0
                    here = np.bincount(owners[a:b], minlength=len(rows)) > 0
                    own = (np.cumsum(here) - 1)[owners[a:b]] | np.where(first[a:b], _FIRST, 0)
                    far = other[a:b]
                    out.append((p, names[0], names[here].tobytes(), held[here].tobytes(), home[a:b][new].tobytes(), np.packbits(new).tobytes(),
                                np.minimum(far, _OTHER).astype("uint8").tobytes(), far[far >= _RARE].tobytes(), own.astype("uint16").tobytes()))
                yield pd.DataFrame(out, columns=_columns(_DEALT))
        at = np.flatnonzero(table)
        yield pd.DataFrame([(-1, 0, b"", b"", at.tobytes(), table[at].tobytes(), b"", b"", b"")], columns=_columns(_DEALT))

    return deal


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The counts that tasks gave as part -1."""
    for batch in batches:
        for at, counts in zip(batch.codes, batch.news):
            yield pd.DataFrame({"at": np.frombuffer(at, "int64"), "n": np.frombuffer(counts, "int64")})


def _place(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in the sorted ``values``, or -1."""
    if not len(values):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return np.where(values[at] == wanted, at, -1)


def _pair(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One code for each word with the word before it, in the order of the word of their part, so that they are found fast."""
    mixed = (words * np.uint64(0x9E3779B97F4A7C15) + before) * np.uint64(0xD6E8FEB86659FD93)
    return np.where(words >= _RARE, words, before) & np.uint64(0xFFFFFFFF00000000) | mixed >> np.uint64(32)


class _Part:
    """The pairs of one part: how often each came in training, and all their occurrences.

    ``often`` says how often each frequent word came in training.
    """

    def __init__(self, rows: pd.DataFrame, often: np.ndarray):
        self.part, self.often, self.pieces = int(rows.part.iloc[0]), often, []
        for r in rows.itertuples(index=False):
            near, owners = np.frombuffer(r.others, "uint8"), np.frombuffer(r.owners, "uint16")
            # A bit per pair says where the next word of the part begins.
            home = np.frombuffer(r.codes, "uint64")[np.cumsum(np.unpackbits(np.frombuffer(r.news, "uint8"), count=len(near)), dtype="int64") - 1]
            other = near.astype("uint64")
            other[near == _OTHER] = np.frombuffer(r.far, "uint64")
            first = owners >= _FIRST
            self.pieces.append((r.chunk, np.frombuffer(r.rows, "int64"), np.frombuffer(r.held, bool), np.where(first, other, home),
                                np.where(first, home, other), owners & (_FIRST - 1)))
        words, before = (np.concatenate([piece[k][~piece[2][piece[5]]] for piece in self.pieces]) for k in (3, 4))
        self.pairs, at, self.customers = np.unique(_pair(words, before), return_index=True, return_counts=True)
        self.after, self.before = words[at], before[at]
        # Frequent words come first among the words, whether they occur here or not.
        self.seen, own = np.flatnonzero(often), np.unique(self.after[self.after >= _RARE])
        self.words = np.r_[self.seen.astype("uint64"), own]
        self.word = _place(self.words, self.after)
        self.counts = np.bincount(self.word, self.customers, len(self.words))
        self.counts[:len(self.seen)] = often[self.seen]
        # The size of a context matters only where a word came more than once.
        repeated = self.before[self.customers > 1]
        self.sized = np.union1d(own, repeated[repeated >= _RARE])

    @cached_property
    def rare(self) -> np.ndarray:
        """The contexts of the part that are not frequent words."""
        return np.unique(np.concatenate([before[before >= _RARE] for *_, before, _ in self.pieces]))

    @cached_property
    def contexts(self) -> np.ndarray:
        """All frequent words, whether they occur here or not, then the others."""
        return np.r_[np.arange(len(self.often), dtype="uint64"), self.rare]

    def own_counts(self) -> np.ndarray:
        """How often the ``sized`` words came, as far as this part knows."""
        return np.r_[self.counts, 0][_place(self.words, self.sized)]

    def seat(self, sizes: np.ndarray, tokens: int) -> Seating:
        """Draw the tables, given how often the ``sized`` words came in all; the last context stands for all that are elsewhere."""
        every = np.r_[self.often, np.r_[sizes, 0][_place(self.sized, self.rare)]]
        return Seating(self.word, _place(self.contexts, self.before), self.customers, np.r_[every, tokens - every.sum()], self.counts)


_MESSAGE, _ANSWER = "part int, sender int, codes binary, numbers binary", "part int, sender int, step int, sums binary"


def _messages(part: int, parts: int, codes: np.ndarray, numbers: np.ndarray) -> list[tuple]:
    """What a part knows of some words, in the order of their codes, for the parts of these words."""
    return [(p, part, codes[a:b].tobytes(), numbers[a:b].astype("uint32").tobytes()) for p, a, b in _cuts(codes, parts)]


def _answers(step: int):
    """A function that sums what all parts know of the words of one part, and answers each with the sums of the words it named."""

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows.part.iloc[0])
        if part < 0:
            out = [(part, part, step, sum(np.frombuffer(n, "float64") for n in rows.numbers).tobytes())]
        else:
            codes = [np.frombuffer(c, "uint64") for c in rows.codes]
            numbers = np.concatenate([np.frombuffer(n, "uint32").reshape(len(c), -1) for c, n in zip(codes, rows.numbers)])
            every, at = np.unique(np.concatenate(codes), return_inverse=True)
            sums = np.column_stack([np.bincount(at, column, len(every)) for column in numbers.T]).astype("uint32")[at]
            out = [(sender, part, step, own.tobytes()) for sender, own in zip(rows.sender, np.split(sums, np.cumsum([len(c) for c in codes])[:-1]))]
        return pd.DataFrame(out, columns=_columns(_ANSWER))

    return answer


def _answered(answers: pd.DataFrame, step: int, width: int) -> np.ndarray:
    """The sums of one step for the words that a part named, in their order."""
    own = answers[answers.step == step].sort_values("sender")
    return np.frombuffer(b"".join(own.sums), "uint32").reshape(-1, width).astype("float64")


def _shared(seating: Seating, frequent: int, seen: int) -> np.ndarray:
    """Per draw what a seating adds to the whole: tables in frequent contexts, tables of frequent words, all tables, other words."""
    return np.array([[*np.bincount(seating.context, t, frequent)[:frequent], *guests[:seen], t.sum(), seating.words - seen]
                     for t, guests in zip(seating.tables, seating.parent_tables)])


def _sums(rows: pd.DataFrame) -> pd.DataFrame:
    """One line per text of a chunk with the sums that the parts found for it."""
    names, at = np.unique(np.concatenate([np.frombuffer(x, "int64") for x in rows.rows]), return_inverse=True)
    sums = np.concatenate([np.frombuffer(x).reshape(3, -1) for x in rows.sums], axis=1)
    return pd.DataFrame(dict(zip(_columns(_SCORES), [names, *(np.bincount(at, column, len(names)) for column in sums)])))


def _kept_by_part(rows: DataFrame, partitions: int) -> DataFrame:
    """Checkpoint rows by their part, so that later steps by part need not shuffle them again."""
    conf = rows.sparkSession.conf
    # Spark knows how checkpointed rows are partitioned only if their plan was fixed.  What was shuffled for them is not needed again.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    before = {key: conf.get(key, "false") for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        return rows.repartition(partitions, "part").sortWithinPartitions("part").checkpoint()
    finally:
        for key, value in before.items():
            conf.set(key, value)


_SCORES = "row long, n_known double, base_score double, score double"


def text_scores(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, held_out) with probabilities of the whole texts, by a model of those not held out.

    Adds n_tokens (words and the end), n_known (those seen in training),
    train_tokens, base_score and score, both log10.  Null texts are empty, and
    have only their end.  Rows that repeat id and text repeat their result.
    Other columns are left out.  Without training texts every token is unseen.
    """
    checkpoint_root(docs.sparkSession)
    given = docs.select("doc_id", text_or_empty("text").alias("text"), F.coalesce("held_out", F.lit(True)).alias("held_out"))
    rows = given.withColumn("row", F.xxhash64("doc_id", "text", "held_out"))
    vocabulary = Vocabulary(_frequent_words(rows.select("row", "text")))
    parts = 8 + int(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARACTERS
    dealt = _kept_by_part(rows.select("row", "text", "held_out").mapInPandas(_deal(vocabulary, parts), _DEALT), 2 * parts)
    # One row at most per pair of frequent words.
    counted = dealt.where("part < 0").mapInPandas(_counted, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    size = len(vocabulary.frequent)
    table = np.zeros((size + 1) ** 2, "int64")
    table[counted["at"].to_numpy("int64")] = counted["n"].to_numpy("int64")
    table = table.reshape(size + 1, size + 1)
    # Each word stands before another one, so a context is as large as its word is frequent.
    tokens, often = int(table.sum()), table.sum(axis=1)[:size]
    seen = np.flatnonzero(often)
    pairs = dealt.where("part >= 0").groupBy("part")

    def ask_sizes(rows: pd.DataFrame) -> pd.DataFrame:
        part = _Part(rows, often)
        return pd.DataFrame(_messages(part.part, parts, part.sized, part.own_counts()), columns=_columns(_MESSAGE))

    def ask_tables(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        part = _Part(rows, often)
        seating = part.seat(_answered(answers, 0, 1)[:, 0], tokens)
        own = seating.totals()[:, size:-2].T
        out = [(-1, part.part, b"", _shared(seating, size, len(seen)).tobytes()), *_messages(part.part, parts, part.rare, own)]
        return pd.DataFrame(out, columns=_columns(_MESSAGE))

    sizes = _kept_by_part(pairs.applyInPandas(ask_sizes, _MESSAGE).groupBy("part").applyInPandas(_answers(0), _ANSWER), 2 * parts)
    asked = pairs.cogroup(sizes.groupBy("part")).applyInPandas(ask_tables, _MESSAGE)
    tables = _kept_by_part(asked.groupBy("part").applyInPandas(_answers(1), _ANSWER), 2 * parts)

    word, context = np.nonzero(table[seen, :size])
    frequent = Seating(word, context, table[seen, :size][word, context], np.r_[often, tokens - often.sum()], often[seen])
    shared = _shared(frequent, size, len(seen))
    for r in tables.where("part < 0").collect():
        shared = shared + np.frombuffer(r.sums).reshape(shared.shape)
    in_context, guests, all_tables, others = np.split(shared, [size, size + len(seen), size + len(seen) + 1], axis=1)
    distinct = len(seen) + int(others[0, 0])

    def whole_model(seating: Seating, in_others: np.ndarray) -> Model:
        """The model for a seating whose contexts are the frequent words, others with these tables, and all that are elsewhere."""
        for own, all_guests in zip(seating.parent_tables, guests):
            own[:len(seen)] = all_guests
        known = np.c_[in_context, in_others]
        return Model(np.c_[known, all_tables - known.sum(axis=1, keepdims=True), np.full(DRAWS, distinct)], tokens, distinct)

    def score_part(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        part = _Part(rows, often)
        seating = part.seat(_answered(answers, 0, 1)[:, 0], tokens)
        model = whole_model(seating, _answered(answers, 1, DRAWS).T)
        weights, times, out = seating.log_weights(model), np.r_[part.counts, 0], []
        for chunk, names, _, words, before, owners in part.pieces:
            place, own = _place(part.words, words), words >= _RARE
            counts = times[place]
            weight = weights(place, _place(part.contexts, before), _place(part.pairs, _pair(words, before)))
            found = own & (counts > 0), own * model.base(counts), weight - own * np.log10(STRENGTH + counts)
            out.append((chunk, names.tobytes(), np.array([np.bincount(owners, x, len(names)) for x in found]).tobytes()))
        return pd.DataFrame(out, columns=["chunk", "rows", "sums"])

    # Frequent words after each other, ready to look up.
    model = whole_model(frequent, np.zeros((DRAWS, 0)))
    cells = np.full((size, size), -1)
    cells[seen[word], context] = np.arange(len(word))
    places = _place(seen, np.arange(size))
    by_pair = frequent.log_weights(model)(np.repeat(places, size), np.tile(np.arange(size), size), cells.reshape(-1)).reshape(size, size)
    by_pair = np.pad(by_pair, (0, 1))
    base_by_word, size_by_word = model.base(often), np.log10(STRENGTH + often)

    def score_frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, text in zip(batch.row, batch.text):
                place, before = (np.minimum(x, size).astype("int64") for x in vocabulary.tokens(text))
                mine = place[place < size]
                out.append((row, len(place), (often[mine] > 0).sum(), base_by_word[mine].sum(), by_pair[place, before].sum() - size_by_word[mine].sum()))
            yield pd.DataFrame(out, columns=["row", "n_tokens", "n_known", "base_score", "score"])

    rare = (pairs.cogroup(sizes.unionByName(tables.where("part >= 0")).groupBy("part")).applyInPandas(score_part, "chunk long, rows binary, sums binary")
            .groupBy("chunk").applyInPandas(_sums, _SCORES)
            .groupBy("row").agg(*[F.sum(c).alias(f"rare_{c}") for c in ("n_known", "base_score", "score")]))
    common = rows.select("row", "text").mapInPandas(score_frequent, f"{_SCORES}, n_tokens long").dropDuplicates(["row"])
    copies = rows.groupBy("row").agg(F.count("*").alias("copies"))
    both = lambda c: F.col(c) + F.coalesce(F.col(f"rare_{c}") / F.col("copies"), F.lit(0.0))
    return (
        rows.select("doc_id", "held_out", "row").join(common.join(copies, "row").join(rare, "row", "left"), "row")
        .select("doc_id", "held_out", "n_tokens", F.round(both("n_known")).cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                both("base_score").alias("base_score"), both("score").alias("score"))
    )


def perplexity(score: float, tokens: int) -> float:
    """Perplexity per token of a text with this log10 probability."""
    return math.pow(10, -score / tokens)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under a model of four folds in five."""
    docs = read_corpus(spark, tables_dir, "documents")
    return text_scores(docs.select("doc_id", "text", (held_out_fold() == 1).alias("held_out")))
