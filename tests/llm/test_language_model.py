import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from wakeline.llm.language_model import CONTEXTS, DISCOUNT, STRENGTH, Model, Seating, document_scores, text_scores

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def tokens(text):
    return [*WORDS.findall((text or "").translate(UPPER)), None]


def check(rows, texts):
    counts = Counter(t for r in rows if not r.held_out for t in tokens(texts[r.doc_id]))
    total = sum(counts.values())
    for r in rows:
        own = [counts[t] for t in tokens(texts[r.doc_id])]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(c > 0 for c in own), total)
        assert math.isclose(r.base_score, sum(math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1))) for c in own), rel_tol=1e-9, abs_tol=1e-9)


def test_all_documents_have_exact_counts_and_better_scores(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = document_scores(spark, folder).collect()
        assert len(rows) == len(texts) and all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 1) for r in rows)
        check(rows, texts)
        held = [r for r in rows if r.held_out]
        assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(2)
    cells = sorted({(int(w), int(c)) for w, c in zip(rng.zipf(1.5, 3000) % 300, rng.integers(0, 9, 3000))})
    word = np.unique([w for w, _ in cells], return_inverse=True)[1]
    context, customers = np.array([c for _, c in cells]), rng.zipf(1.6, len(cells)).clip(1, 500)
    seating = Seating(word, context, customers, np.bincount(context, customers, CONTEXTS))
    totals = seating.totals()
    model = Model(totals, int(customers.sum()), seating.words)
    every = np.r_[np.arange(seating.words), -1]
    for c in (0, 5, 77):
        place = {w: i for i, (w, k) in enumerate(zip(word, context)) if k == c}
        cell = np.array([place.get(w, -1) for w in every])
        assert np.isclose((10 ** seating.log_probabilities(model)(every, np.full(len(every), c), cell)).sum(), 1)


def test_order_matters_and_odd_rows_survive(spark):
    rows = [(k, "red fish swim. blue birds fly. " * 9, False) for k in range(60)] + [
        (100, "red fish swim. blue birds fly.", True), (101, "fly. birds blue swim. fish red", True), (102, None, True), (103, "", False), (104, "unseen", True), (None, "red", None), (None, "red", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").selectExpr("*", "1 AS row", "2 AS score")
    got = {r.doc_id: r for r in text_scores(docs).collect()}
    assert got[100].score > got[101].score + 2 and got[102].n_tokens == 1 and got[104].n_known == 1
    check([r for r in got.values() if r.doc_id is not None], {i: t for i, t, _ in rows})
    assert text_scores(docs.limit(0)).count() == 0
    assert [r.n_known for r in text_scores(docs.where("held_out")).collect()] == [0] * 4


def test_every_word_before_sets_its_own_context(spark):
    # Invented words w1 to w600 in steps of k, so that no word follows another one twice: each pair has one table.
    texts = {k: " ".join(f"w{k * j % 601}" for j in range(1, 601)) for k in range(1, 13)}
    texts |= {100: "w5 w6 w8 w7", 101: "w1 new w3 w9 w9", 102: "", 103: "w600 w599 w3 " * 40}
    got = {r.doc_id: r for r in text_scores(spark.createDataFrame([(i, t, i >= 100) for i, t in texts.items()], "doc_id long, text string, held_out boolean")).collect()}
    learned = [tokens(t) for i, t in texts.items() if i < 100]
    pairs, counts = Counter(p for t in learned for p in zip([None, *t], t)), Counter(w for t in learned for w in t)
    assert set(pairs.values()) == {1}
    total, d = sum(counts.values()), DISCOUNT

    def probability(before, word):
        parent = (counts[word] - d if counts[word] else STRENGTH + d * len(counts)) / (STRENGTH + total)
        return ((1 - d) * pairs[before, word] + (STRENGTH + d * counts[before]) * parent) / (STRENGTH + counts[before])

    for i, text in texts.items():
        own = tokens(text)
        assert math.isclose(got[i].score, sum(math.log10(probability(b, w)) for b, w in zip([None, *own], own)), rel_tol=1e-9)
