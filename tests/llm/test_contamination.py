import hashlib
import re

from wakeline.llm.contamination import contamination, document_contamination, without_benchmark_text

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORDS.findall((text or "").translate(UPPER))


def brute(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    lengths = {len(w) for w in windows}
    result = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if got := windows.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= got
        result[doc] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    return result


def test_all_documents_match_brute_force(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(k, "text").collect()]
                       for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
        want = brute(docs, items)
        assert sum(n > 0 for _, n, _ in want.values()) > 0
        for r in document_contamination(spark, folder).collect():
            n, hit, found = want[r.doc_id]
            digest = hashlib.sha256(",".join(found).encode()).hexdigest()
            assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n, hit, len(found), digest, hit > 0)


def test_every_span_length_and_alignment(spark):
    item = [f"i{k}" for k in range(25)]
    items = [(1, " ".join(item)), (2, "short one"), (3, "UPPER Été solo"), (4, None), (None, "no id at all"), (5, "...")]
    docs = [(100 * n + at, " ".join(["x"] * at + item[at:at + n] + ["y"] * 3)) for n in range(8, 13) for at in (0, 3, 13)]
    docs += [(1, "a short one, short one"), (2, "upper Été solo"), (3, "upper été solo"), (4, None), (5, ""), (6, "say no id at all"), (7, "short")]
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in
           contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == brute(docs, items)


def test_clean_rows_stay_with_their_columns(spark):
    docs = spark.createDataFrame([(1, "bad words", "a"), (None, None, "b"), (None, "fine", "c"), (2, "fine", "d")], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(9, "bad words")], "item_id long, text string")
    kept = without_benchmark_text(docs, items)
    assert kept.columns == docs.columns and sorted(r.item_id for r in kept.collect()) == ["b", "c", "d"]
    assert without_benchmark_text(docs, items.limit(0)).count() == 4
    assert contamination(docs.limit(0), items).count() == 0
