"""Packing tokenized texts into training sequences by vector bin packing.

A sequence is a bin with three limits at once: tokens, segments, and tokens that
bear loss.  It is filled with the example whose demands have the greatest dot
product with the room that is left, so an example that uses what is plentiful
goes first.  When no whole example fits, the head of the longest one fills the gap.

Every task packs its own part of the table while it reads, with a bounded pool of
examples to choose from, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.corpus import read_corpus, text_or_empty

# The byte-level vocabulary, how it splits texts, and its one special token.
RANKS = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
# Examples that a task chooses from, and characters from which a text's ids are made as an array at once.
POOL, LONG_TEXT = 2048, 1 << 20


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""
    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


def load_tokenizer(folder: str):
    """The tokenizer of a folder that every executor has."""
    import tiktoken

    with open(os.path.join(folder, RANKS), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_ids(tokenizer, text: str) -> np.ndarray:
    """The ids of a text as little-endian 32-bit numbers."""
    if len(text) >= LONG_TEXT:
        return tokenizer.encode_to_numpy(text, allowed_special="all").astype("<u4")
    return np.array(tokenizer.encode(text, allowed_special="all"), dtype="<u4")


class Packer:
    """Examples waiting to be packed, and the sequences made of them.

    An example is (key, ids, silent): its first ``silent`` tokens, such as a
    prompt, bear no loss.  Sequences are lists of pieces (key, ids of the whole
    example, start, length, tokens that bear loss).
    """

    def __init__(self, limits: Limits):
        self.limits = limits
        self.waiting: list[tuple] = []
        # Tokens left and tokens left that bear loss, for the examples in ``waiting``.
        self.demand = np.zeros((2, 4 * POOL), dtype="int64")

    def add(self, key, ids: np.ndarray, silent: int = 0) -> Iterator[list[tuple]]:
        """Take in an example; parts that fill a sequence on their own are returned at once."""
        start, full = 0, self.limits.tokens
        while len(ids) - start >= full and full - min(max(silent - start, 0), full) <= self.limits.loss_tokens:
            yield [(key, ids, start, full, full - min(max(silent - start, 0), full))]
            start += full
        if start < len(ids):
            self._wait(key, ids, start, silent)

    def _wait(self, key, ids: np.ndarray, start: int, silent: int) -> None:
        n = len(self.waiting)
        if n == self.demand.shape[1]:
            self.demand = np.concatenate([self.demand, np.zeros_like(self.demand)], axis=1)
        self.waiting.append((key, ids, start, silent))
        self.demand[:, n] = len(ids) - start, len(ids) - max(start, silent)

    def _leave(self, at: int) -> tuple:
        example, last = self.waiting[at], self.waiting.pop()
        if at < len(self.waiting):
            self.waiting[at] = last
            self.demand[:, at] = self.demand[:, len(self.waiting)]
        return example

    def fill(self) -> list[tuple]:
        """One sequence from the waiting examples."""
        limits, pieces = self.limits, []
        tokens, segments, loss = limits.tokens, limits.segments, limits.loss_tokens
        while tokens and segments and self.waiting:
            size, bearing = self.demand[:, :len(self.waiting)]
            match = size * (tokens / limits.tokens**2) + bearing * (loss / limits.loss_tokens**2) + segments / limits.segments**2
            at = int(np.argmax(np.where((size <= tokens) & (bearing <= loss), match, -1)))
            if size[at] <= tokens and bearing[at] <= loss:
                taken = int(size[at])
            else:
                # Nothing fits whole: the example that leaves the longest rest is cut, as long as some token of it fits.
                room = np.minimum(tokens, size - bearing + loss)
                at = int(np.argmax(np.where(room > 0, size, -1)))
                taken = int(room[at])
                if taken <= 0:
                    break
            key, ids, start, silent = self._leave(at)
            costs = taken - min(max(silent - start, 0), taken)
            pieces.append((key, ids, start, taken, costs))
            if start + taken < len(ids):
                self._wait(key, ids, start + taken, silent)
            tokens, segments, loss = tokens - taken, segments - 1, loss - costs
        return pieces


def unpadded(pieces: list[tuple], full: int) -> Iterator[list[tuple]]:
    """A sequence as it is if it is full, else as shorter ones whose lengths are powers of two."""
    left = sum(piece[3] for piece in pieces)
    pieces = pieces[::-1]
    while left:
        room = full if left == full else 1 << (left.bit_length() - 1)
        left, part = left - room, []
        while room:
            key, ids, start, length, costs = pieces.pop()
            taken = min(length, room)
            # Tokens that bear loss are the last ones of a piece.
            spent = max(0, taken - (length - costs))
            part.append((key, ids, start, taken, spent))
            if taken < length:
                pieces.append((key, ids, start + taken, length - taken, costs - spent))
            room -= taken
        yield part


def _rows(sequences: list[list[tuple]], first: int) -> pd.DataFrame:
    """The output rows of sequences numbered from ``first``."""
    rows = []
    for number, pieces in enumerate(sequences, first):
        offset = 0
        for key, ids, start, length, costs in pieces:
            rows.append((key, start, length, ids[start:start + length].tobytes(), costs, len(ids), number, offset))
            offset += length
    return pd.DataFrame(rows, columns=["key", "start", "length", "ids", "loss_tokens", "doc_tokens", "sequence_id", "offset"])


def pack_examples(rows: DataFrame, tokenizer_dir: str, key: str = "doc_id", text: str = "text", prompt: str | None = None,
                  limits: Limits = Limits(), end_id: int = 1) -> DataFrame:
    """The token ids of all rows, packed into sequences within ``limits``.

    An example is the ids of its prompt, if ``prompt`` names a column, then those
    of its text and ``end_id``; the prompt bears no loss.  Null texts count as
    empty, so such an example is only its end.  Each id lands in one piece: key,
    start (ids before it in its example), length, ids (little-endian 32-bit
    numbers), loss_tokens, doc_tokens (ids of the example), sequence_id, offset
    (ids before it in the sequence).  Repeated rows are examples of their own, an
    empty table gives no rows, and other columns are not read.

    Sequences are meant to run padded to ``limits.tokens``, or unpadded if their
    length is a power of two.  What does not fill a sequence is therefore dealt to
    shorter ones of such lengths: a few at the end of each task, and more only
    where the other two limits leave room for tokens.
    """
    columns = [F.col(key).alias("key"), text_or_empty(text).alias("text")]
    columns.append(text_or_empty(prompt).alias("prompt") if prompt else F.lit("").alias("prompt"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, packer, end = load_tokenizer(tokenizer_dir), Packer(limits), np.array([end_id], dtype="<u4")
        number = TaskContext.get().partitionId() << 36
        done: list[list[tuple]] = []
        for batch in batches:
            for name, body, before in zip(batch["key"], batch["text"], batch["prompt"]):
                silent = token_ids(tokenizer, before) if before else end[:0]
                done += packer.add(name, np.concatenate([silent, token_ids(tokenizer, body), end]), len(silent))
                if len(packer.waiting) >= 2 * POOL:
                    while len(packer.waiting) > POOL:
                        done += unpadded(packer.fill(), limits.tokens)
                if len(done) >= POOL:
                    yield _rows(done, number)
                    number, done = number + len(done), []
        while packer.waiting:
            done += unpadded(packer.fill(), limits.tokens)
        if done:
            yield _rows(done, number)

    schema = (f"key {dict(rows.dtypes)[key]}, start long, length long, ids binary, loss_tokens long, doc_tokens long, "
              "sequence_id long, offset long")
    return rows.select(*columns).mapInPandas(pack, schema).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR."""
    pieces = pack_examples(read_corpus(spark, tables_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
