import random
from zlib import crc32

import numpy as np

from wakeline.llm.toxicity import ToxicityModel, document_toxicity, fit, train_toxicity, with_toxicity, without_toxic


def texts(seed, n, insults=()):
    """Made-up texts of random syllables, with insults spread over some of them."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ba", "lo", "mi", "tur", "en", "sa"]) for _ in range(rng.randint(2, 4)))
    out = []
    for _ in range(n):
        words = [word() for _ in range(rng.randint(40, 300))]
        for _ in range(3 if insults else 0):
            words[rng.randrange(len(words))] = rng.choice(insults) + rng.choice(["", "en", "sa"])
        out.append(" ".join(words))
    return out


def test_gradients_match_differences():
    model = ToxicityModel({"<a>": 1.0, "<bcde": -0.5, "cdef>": 2.0})
    windows = [[(0, 0), (3, 1)], [(127, 2)], []]
    cache, error = {}, np.array([0.3, -1.0, 0.5])
    model.logits(windows, cache)
    for name, grad in model.gradients(cache, error).items():
        weight = model.weights[name].reshape(-1)
        for i in (0, len(weight) // 2, len(weight) - 1):
            kept, step = weight[i], 1e-5
            weight[i] = kept + step
            above = model.logits(windows) @ error
            weight[i] = kept - step
            below = model.logits(windows) @ error
            weight[i] = kept
            assert abs((above - below) / (2 * step) - grad.reshape(-1)[i]) < 1e-6, name


def test_other_forms_and_places_are_found(spark):
    model = fit(texts(1, 120, ["grobnak", "velpik"]), texts(2, 200))
    plain = texts(3, 1)[0]
    rows = [(1, plain), (2, None), (3, ""), (4, plain + " Grobnaklo, velpiktur! " + plain), (5, (plain + " ") * 40 + "velpik grobnak Velpikba")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS score")
    assert [r.doc_id for r in without_toxic(docs, model).orderBy("doc_id").collect()] == [1, 2, 3]
    assert without_toxic(docs, model).columns == docs.columns
    assert with_toxicity(docs.limit(0), model).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    model = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert without_toxic(docs, model).count() == 2


def test_held_out_accuracy(spark, medium_dir):
    folder = medium_dir.replace("sf0.01", "sf0.1")
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = [r for r in document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in truth]
    assert all(crc32(str(r.doc_id).encode()) % 5 == 0 for r in got)
    called = [truth[r.doc_id] for r in got if r.predicted]
    assert sum(called) >= 0.9 * sum(truth[r.doc_id] for r in got) and sum(called) >= 0.95 * len(called)


def test_all_telling_words_count():
    """However many words tell, none is left out; made-up words stand for insults."""
    from wakeline.llm.toxicity import choose_vocabulary
    insults = [f"grr{k}" for k in range(700)]
    toxic = [" ".join(["you", *insults[k % 70::70]]) for k in range(1400)]
    found = choose_vocabulary(toxic, [f"you and word{k % 50} here" for k in range(4200)])
    assert all(f"<{x}>" in found for x in insults) and "<you>" not in found
