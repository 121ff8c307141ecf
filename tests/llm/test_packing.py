"""Packed sequences against the tokenizer's own output and the limits they must keep."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wakeline.llm.packing import Limits, pack_examples, packed_documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")


def restored(pieces):
    """The ids of each example from its pieces in order, which must join without gaps."""
    found = {}
    for row in sorted(pieces, key=lambda r: (str(r.doc_id), r.start)):
        ids = found.setdefault(row.doc_id, [])
        assert row.start == len(ids)
        ids += np.frombuffer(row.ids, "<u4").tolist()
    return found


def check_sequences(pieces, limits):
    """Limits and gapless offsets hold; returns the length of each sequence."""
    sequences = {}
    for row in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        parts = sequences.setdefault(row.sequence_id, [])
        assert row.offset == sum(p.length for p in parts)
        parts.append(row)
    lengths = []
    for parts in sequences.values():
        lengths.append(sum(p.length for p in parts))
        assert lengths[-1] <= limits.tokens and len(parts) <= limits.segments
        assert sum(p.loss_tokens for p in parts) <= limits.loss_tokens
    return lengths


def test_all_ids_once_and_no_padding(spark, tokenizer):
    # Made-up texts: empty, missing, one word, very long, with white space runs and a special token's name.
    texts = ["", None, "word", "a  b \n\n c\t d", "don't <|endoftext|> stop", "naïve 漢字 😀 ١٢٣", "long text, " * 9000]
    texts += [f"text {i} " * (i % 90) for i in range(600)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = pack_examples(rows, FOLDER).collect()
    lengths = check_sequences(pieces, Limits())
    assert all(n == 2048 or n & (n - 1) == 0 for n in lengths)
    assert sum(n < 2048 for n in lengths) <= 3 * 11
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    assert restored(pieces) == expected
    assert all(r.doc_tokens == len(expected[r.doc_id]) for r in pieces)


def test_three_limits_at_once_for_instruction_data(spark, tokenizer):
    limits = Limits(tokens=256, segments=4, loss_tokens=100)
    # Made-up instructions and answers of many lengths, some with answers above the limit.
    rows = [(i, "please explain " * (i * 7 % 40), "an answer " * (i * 13 % 75)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, ask string, reply string").repartition(2)
    pieces = pack_examples(frame, FOLDER, text="reply", prompt="ask", limits=limits).collect()
    check_sequences(pieces, limits)
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    assert restored(pieces) == {i: ids(ask) + ids(reply) + [1] for i, ask, reply in rows}
    borne = {}
    for row in pieces:
        borne[row.doc_id] = borne.get(row.doc_id, 0) + row.loss_tokens
    assert borne == {i: len(ids(reply)) + 1 for i, _, reply in rows}


def test_documents(spark, small_dir, odd_dir, tokenizer):
    for folder in (small_dir, odd_dir):
        documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        rows = packed_documents(spark, folder).collect()
        expected = sorted((d.doc_id, len(tokenizer.encode(d.text or "", add_special_tokens=False).ids) + 1) for d in documents)
        assert sum(r.length for r in rows) == sum(n for _, n in expected)
        assert {(r.doc_id, r.doc_tokens) for r in rows} == set(expected)
        whole = {d.doc_id: d.text or "" for d in documents}
        for row in rows[::50]:
            ids = np.array(tokenizer.encode(whole[row.doc_id], add_special_tokens=False).ids + [1], "<u4")
            assert len(ids) != row.doc_tokens or row.ids_crc32 == zlib.crc32(ids[row.start:row.start + row.length].tobytes())


def test_empty_table(spark):
    assert pack_examples(spark.createDataFrame([], "doc_id long, text string, start int"), FOLDER).count() == 0
