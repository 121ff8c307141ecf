"""Groups of documents with similar word shingles, found by an exact similarity join.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75.  No link is missed:

1. Documents with equal sets form one class, which takes part once.
2. A class in a link shares at least three quarters of its shingles with others.
   One exchange of half of all hashed shingles finds most classes that have too
   many of their own already in that half, and these end there.
3. Of the rest, two linked classes share one of their rarest shingles, those up
   to the number that may differ plus one.  Classes connected in this way lie in
   one bucket.
4. In each bucket, classes similar to its most typical member are linked to it.
   The others search the bucket by T-occurrence with the DivideSkip strategy:
   short inverted lists are merged, long ones are probed by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wakeline.llm.components import connected_components
from wakeline.llm.corpus import read_corpus
from wakeline.session import checkpoint_root

SHINGLE = 5
# Similarity in percent.
SIMILAR = 75
# Shingles that one task counts at a time, and classes it indexes or looks up at a time.
PART_SHINGLES, BLOCK_CLASSES = 4_000_000, 2000
_HALF = np.uint64(1 << 63)
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]


class _WordHashes(dict):
    """Hashes of words, computed once per word."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: dict) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles; a shorter text has one, of all its words.

    Splitting bytes separates words at ASCII white space only, and lowers A to Z only.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, "uint64")
    values = np.fromiter(map(hashes.__getitem__, words), "uint64", len(words))
    size = min(SHINGLE, len(words))
    out = np.full(len(words) - size + 1, size, "uint64")
    for k in range(size):
        out = (out ^ values[k:k + len(out)]) * _MIX[k]
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _class_of(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets(texts: pd.Series, hashes: _WordHashes) -> list[np.ndarray]:
    if len(hashes) > 1_000_000:
        hashes.clear()
    return [shingle_set(text, hashes) for text in texts]


def _classes(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    hashes = _WordHashes()
    for texts in batches:
        sets = _sets(texts, hashes)
        yield pd.DataFrame({"n_shingles": [len(s) for s in sets], "n_lower": [np.searchsorted(s, _HALF) for s in sets], "class": [_class_of(s) for s in sets]})


def _named_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Node, which is the class, and shingles of each text that has some; copies within a piece once."""
    hashes = _WordHashes()
    for batch in batches:
        for start in range(0, len(batch), 1000):
            named = {_class_of(s): s.tobytes() for s in _sets(batch.text.iloc[start:start + 1000], hashes) if len(s)}
            if named:
                yield pd.DataFrame({"node": list(named), "shingles": list(named.values())})


def _dealt(sets: pd.DataFrame, bits: int, lower: bool = False) -> pd.DataFrame:
    """The shingles of ``sets``, or only those with a leading bit of 0, in parts by their ``bits`` leading bits.

    A part receives, for all classes of the piece together, the classes, how many
    shingles each has in it, and the next 32 bits of the shingles.
    """
    every = np.frombuffer(b"".join(sets.shingles), "uint64")
    owner = np.repeat(np.arange(len(sets)), [len(s) // 8 for s in sets.shingles])
    if lower:
        every, owner = every[every < _HALF], owner[every < _HALF]
    part = (every >> np.uint64(64 - bits)).astype("int64")
    order = np.argsort(part, kind="stable")
    owner, cuts = owner[order], np.searchsorted(part[order], np.arange(2**bits + 1))
    low, names, rows = (every[order] >> np.uint64(32 - bits)).astype("uint32"), sets.node.to_numpy("int64"), []
    for p in range(2**bits):
        own = owner[cuts[p]:cuts[p + 1]]
        if len(own):
            first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            counts = np.diff(np.r_[first, len(own)]).astype("int32")
            rows.append((p, names[own[first]].tobytes(), counts.tobytes(), low[cuts[p]:cuts[p + 1]].tobytes()))
    return pd.DataFrame(rows, columns=["part", "classes", "counts", "shingles"])


def _deal_texts(bits: int):
    return lambda batches: (_dealt(sets, bits, lower=True) for sets in _named_sets(batches))


def _deal_sets(bits: int):
    return lambda batches: (_dealt(sets, bits) for sets in batches if len(sets))


_DEALT = "part int, classes binary, counts binary, shingles binary"


def _joined(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Classes, first places of their shingles, shingles, and the number of different classes that have each shingle."""
    read = lambda column, kind: np.concatenate([np.frombuffer(x, kind) for x in rows[column]])
    classes, counts, shingles = read("classes", "int64"), read("counts", "int32"), read("shingles", "uint32")
    owner = np.repeat(np.unique(classes, return_inverse=True)[1], counts)
    pairs = np.unique((shingles.astype("uint64") << np.uint64(32)) | owner.astype("uint64"))
    values, times = np.unique((pairs >> np.uint64(32)).astype("uint32"), return_counts=True)
    return classes, np.r_[0, np.cumsum(counts)[:-1]], shingles, times[np.searchsorted(values, shingles)]


def _shared(rows: pd.DataFrame) -> pd.DataFrame:
    """How many shingles of each class in this part other classes have too."""
    classes, first, _, times = _joined(rows)
    shared = np.add.reduceat((times > 1).astype("int64"), first)
    return pd.DataFrame({"part": rows.part.iloc[0], "class": classes, "shared": shared})[shared > 0].drop_duplicates()


def _frequencies(rows: pd.DataFrame) -> pd.DataFrame:
    """The frequencies of the shingles of each class in this part, in their order."""
    classes, first, _, times = _joined(rows)
    pieces = np.split(times.astype("int32"), first[1:])
    return pd.DataFrame({"part": rows.part.iloc[0], "class": classes, "times": [p.tobytes() for p in pieces]}).drop_duplicates("class")


def _may_differ(size: np.ndarray | int) -> np.ndarray | int:
    """How many shingles of a set of this size may be missing in a similar set."""
    return size - (size * SIMILAR + 99) // 100


def _rare_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The shared shingles among the rarest ones of each class, enough that similar classes have one in common."""
    for batch in batches:
        for node, own, parts in zip(batch.node, batch.shingles, batch.times):
            shingles, times = np.frombuffer(own, "uint64"), np.frombuffer(b"".join(parts), "int32")
            if (times == 1).sum() > _may_differ(len(shingles)):
                continue
            rare = np.lexsort((shingles, times))[:_may_differ(len(shingles)) + 1]
            yield pd.DataFrame({"key": shingles[rare[times[rare] > 1]].view("int64"), "node": node})


def _similar(common, one, other):
    return 100 * common >= SIMILAR * (one + other - common)


def _near_typical(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whether each class links with the typical class of its bucket."""
    for batch in batches:
        near = []
        for own, typical in zip(batch.shingles, batch.typical_shingles):
            a, b = np.frombuffer(own, "uint64"), np.frombuffer(typical, "uint64")
            near.append(bool(_similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))))
        yield batch.drop(columns="typical_shingles").assign(near=near)


class ShingleIndex:
    """Inverted lists of a block of sets, for T-occurrence searches."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], "int64")
        every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(every, kind="stable")
        self.owners = owner[order]
        self.keys, first = np.unique(every[order], return_index=True)
        self.bounds = np.r_[first, len(every)]

    def search(self, query: np.ndarray) -> np.ndarray:
        """Places of all sets similar to ``query``."""
        at = np.minimum(np.searchsorted(self.keys, query), len(self.keys) - 1)
        at = at[self.keys[at] == query]
        needed = (len(query) * SIMILAR + 99) // 100
        if len(at) < needed:
            return np.empty(0, "int64")
        lengths = self.bounds[at + 1] - self.bounds[at]
        at = at[np.argsort(lengths, kind="stable")]
        # Long lists are only probed.  More of them leave fewer lists to merge, but more candidates to probe for.
        skipped = min(needed - 1, int(needed / (1 + 0.01 * np.log2(max(2, lengths.max())))))
        short, long = at[:len(at) - skipped], at[len(at) - skipped:]
        merged = np.concatenate([self.owners[self.bounds[k]:self.bounds[k + 1]] for k in short])
        found, common = np.unique(merged, return_counts=True)
        left = len(long)
        keep = (common >= needed - left) & (100 * np.minimum(self.sizes[found], len(query)) >= SIMILAR * np.maximum(self.sizes[found], len(query)))
        found, common = found[keep], common[keep]
        for k in long:
            if not len(found):
                break
            owners = self.owners[self.bounds[k]:self.bounds[k + 1]]
            place = np.minimum(np.searchsorted(owners, found), len(owners) - 1)
            common = common + (owners[place] == found)
            left -= 1
            keep = common >= needed - left
            found, common = found[keep], common[keep]
        return found[_similar(common, self.sizes[found], len(query))]


def _search_block(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    links = []
    if len(rows) and len(queries):
        index, names = ShingleIndex([np.frombuffer(x, "uint64") for x in rows.shingles]), rows.node.to_numpy()
        for node, shingles in zip(queries.node, queries.shingles):
            links += [(node, names[i]) for i in index.search(np.frombuffer(shingles, "uint64")) if names[i] != node]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between classes that connect all similar classes, as ``a`` and ``b``; every searching class has all its links."""
    sizes = classes.where("n_shingles > 0").groupBy("class").agg(F.max("n_shingles").alias("size"), F.max("n_lower").alias("lower"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    bits = lambda shingles: max(4, int(np.ceil(np.log2(max(1, shingles / PART_SHINGLES)))))

    shared = (
        texts.select("text").mapInPandas(_deal_texts(bits(total)), _DEALT)
        .groupBy("part").applyInPandas(_shared, "part int, class long, shared long")
        .groupBy("class", "part").agg(F.max("shared").alias("shared")).groupBy("class").agg(F.sum("shared").alias("shared"))
    )
    alone = F.col("lower") - F.coalesce("shared", F.lit(0))
    may_differ = F.col("size") - F.ceil(F.col("size") * SIMILAR / 100)
    # Different sets can only be similar from three shingles on.
    chosen = sizes.where("size > 2").join(shared, "class", "left").where(alone <= may_differ).select("class", "size").checkpoint()
    chosen_total = chosen.agg(F.sum("size")).first()[0] or 0
    members = classes.join(chosen, "class").groupBy("class").agg(F.min("doc_id").alias("member")).select("member").distinct()
    sets = (
        texts.join(members, F.col("doc_id").eqNullSafe(F.col("member")), "left_semi").select("text")
        .mapInPandas(_named_sets, "node long, shingles binary")
        .join(chosen, F.col("node") == F.col("class"), "left_semi")
        .groupBy("node").agg(F.first("shingles").alias("shingles")).checkpoint()
    )
    times = (
        sets.mapInPandas(_deal_sets(bits(chosen_total)), _DEALT).groupBy("part").applyInPandas(_frequencies, "part int, class long, times binary")
        .groupBy(F.col("class").alias("node")).agg(F.sort_array(F.collect_list(F.struct("part", "times"))).alias("parts"))
        .select("node", F.col("parts.times").alias("times"))
    )
    keys = sets.join(times, "node").select("node", "shingles", "times").mapInPandas(_rare_keys, "key long, node long").checkpoint()
    first = keys.groupBy("key").agg(F.min("node").alias("b"))
    buckets = connected_components(keys.join(first, "key").select(F.col("node").alias("a"), "b")).withColumnRenamed("component", "bucket")

    placed = sets.join(buckets, "node")
    # The most typical class of a bucket has the most rare keys in common with others.
    degree = keys.join(keys.groupBy("key").agg(F.count("*").alias("times")), "key").groupBy("node").agg(F.sum("times").alias("degree"))
    typical = (
        buckets.join(degree, "node").groupBy("bucket").agg(F.max_by("node", F.struct("degree", "node")).alias("typical"))
        .join(sets.select(F.col("node").alias("typical"), F.col("shingles").alias("typical_shingles")), "typical")
    )
    judged = (
        placed.join(typical, "bucket").select("node", "bucket", "typical", "shingles", "typical_shingles")
        .mapInPandas(_near_typical, "node long, bucket long, typical long, shingles binary, near boolean").checkpoint()
    )
    # Buckets are searched in packs of blocks, so small ones share a task and large ones are spread.
    packs = max(1, (judged.count() + BLOCK_CLASSES - 1) // BLOCK_CLASSES)
    packed = judged.withColumn("pack", F.pmod(F.xxhash64("bucket"), F.lit(packs)))
    blocks = packed.groupBy("pack").agg(
        F.ceil(F.count("*") / BLOCK_CLASSES).cast("int").alias("row_blocks"),
        F.greatest(F.lit(1), F.ceil(F.count_if(~F.col("near")) / BLOCK_CLASSES)).cast("int").alias("query_blocks"))
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    packed = packed.join(blocks, "pack")
    rows = packed.withColumn("i", own("row_blocks")).withColumn("j", every("query_blocks")).select("pack", "i", "j", "node", "shingles")
    queries = packed.where("not near").withColumn("j", own("query_blocks")).withColumn("i", every("row_blocks")).select(
        *[F.col(c).alias(c) for c in ("pack", "i", "j", "node", "shingles")])
    searched = rows.groupBy("pack", "i", "j").cogroup(queries.groupBy("pack", "i", "j")).applyInPandas(_search_block, "a long, b long")
    return judged.where("near AND node != typical").select(F.col("node").alias("a"), F.col("typical").alias("b")).unionByName(searched)


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id linked with it.

    Other columns are ignored.  Null texts and texts without words have no
    shingles and link with nothing.  Repeated rows repeat their result; a null id
    is never the smallest of a group unless all its ids are null.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    classes = texts.select("doc_id", F.pandas_udf(_classes, "n_shingles long, n_lower long, class long")("text").alias("set")).select("doc_id", "set.*").checkpoint()
    groups = connected_components(_links(texts, classes)).checkpoint()
    smallest = (
        classes.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("first_id"))
        .join(groups, F.col("class") == F.col("node"), "left").withColumn("component", F.coalesce("component", "class"))
        .select("class", "component", "first_id")
    )
    ids = smallest.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (
        classes.join(smallest.join(ids, "component").select("class", "component_id"), "class", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, columns unchanged, with one row of each group of similar texts; all rows without words stay.

    The row with the smallest doc_id stays.  Rows are told apart by id and text, so
    different texts under one id are judged apart, and equal rows count as copies.
    """
    row = F.xxhash64("doc_id", "text")
    groups = similar_groups(docs.select(row.alias("doc_id"), "text")).where("n_shingles > 0").select(F.col("doc_id").alias("__row"), "component_id").checkpoint()
    ids = docs.select(row.alias("__row"), "doc_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    kept = groups.join(ids, "__row").groupBy("component_id").agg(F.min(order)["__row"].alias("kept"))
    copies = groups.join(kept, "component_id").where("__row != kept").select("__row").distinct()
    repeated = groups.join(kept, F.col("__row") == F.col("kept"), "left_semi").groupBy("__row").count().where("count > 1").select("__row")
    left = docs.withColumn("__row", row).join(copies, "__row", "left_anti")
    once = left.join(repeated, "__row", "left_anti").unionByName(left.join(repeated, "__row", "left_semi").dropDuplicates(["__row"]))
    return once.select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_groups(read_corpus(spark, tables_dir, "documents"))
