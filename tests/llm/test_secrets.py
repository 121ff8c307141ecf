import hashlib
import itertools
import re

import numpy as np
import pytest

from wakeline.llm.secrets import OUTSIDE, REACH, SecretField, Stretch, document_secrets, fit, stretches, train_field, with_secrets

# All credentials here are made up for the tests.
TEXTS = [f'we met and then token = "{hashlib.sha1(bytes([k])).hexdigest()}" was set, as said. call 555-{k:04} or mail a{k}@b.example now' for k in range(40)]
TEXTS += [f"the {w} of that {v} was said to be fine, and {v} too" for w in ("internationalisation", "Rechtsschutzversicherung", "incomprehensibilities") for v in ("counterrevolutionaries", "JavaScript", "YouTube", "getOwnPropertyNames")]
TEXTS += [f"in {1900 + k} there were {k} of them, x = {k} and no more; see http://h.example/{k}/page" for k in range(60)]


@pytest.fixture(scope="module")
def field():
    return fit(TEXTS)


def slow_spans(text):
    """Every pattern applied as it is worded: match, then drop what is too short."""
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 12]
    out += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    out += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return [f"{kind}:{a}:{b}" for a, _, kind, b in sorted(out)]


def test_all_documents_keep_their_pattern_matches(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        for r in document_secrets(spark, folder).collect():
            want = slow_spans(texts[r.doc_id])
            assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
            assert [s for s in r.spans.split(",") if s and not s.startswith("field")] == want
            assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in want) for k in ("assign", "access", "hex"))


def test_patterns_on_awkward_texts(spark, field):
    texts = ["Token: token: abcdefghijklmn", "API_KEY='AKIA" + "Z9" * 10 + "'", "to\u212aen=aaaaaaaaaaaaaaaa", "pa\u017f\u017fword=bbbbbbbbbbbbbb", "é secret : x" + "y" * 12, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS secrets")
    for r in with_secrets(docs, field).collect():
        assert [f"{s.kind}:{s.start}:{s.end}" for s in r.secrets if s.kind != "field"] == slow_spans(r.text or "")
    assert with_secrets(docs.limit(0), train_field(docs.limit(0))).count() == 0


def test_field_finds_what_no_pattern_describes(field):
    text = 'the rest was fine. credential = "G7h2K9q4Zt1Xw8Vb3Nm6Rp5Ls0Dy" and 12 more on page 7'
    (found,) = field.spans([text])
    assert [(text[a:b], kind) for a, kind, b in found] == [("G7h2K9q4Zt1Xw8Vb3Nm6Rp5Ls0Dy", "field")]
    assert field.spans(["on 12 May 2024 call 555-0100, mail a@b.example or see http://h.example/a1/b2c3d4"]) == [[]]


def test_field_finds_secrets_of_letters_only(field):
    for secret, text in (("correcthorsebatterystaple", "the password is correcthorsebatterystaple and no more"), ("GhTkQzXwVbNmRpLsDyUoKe", "then we set GhTkQzXwVbNmRpLsDyUoKe as said")):
        (found,) = field.spans([text])
        assert [(text[a:b], kind) for a, kind, b in found] == [(secret, "field")]
    ordinary = ["such internationalization of telecommunications was said to be good", "die Geschwindigkeitsbegrenzung gilt, the iPhone and JavaScript do not", "call getElementsByClassName on it"]
    assert field.spans(ordinary) == [[], [], []]


def test_stretches_decode_like_the_whole_text(field):
    for text in TEXTS[:3] + [" ".join(TEXTS[:4]), "a 1 b c d e f 2 g h i 3", "1", "x=1 " * 9 + "end"]:
        runs = stretches(text)
        whole = Stretch(text, [m.span() for m in re.finditer(r"\S+", text)], runs[0].features[0][-1])
        (tags,) = field.decode([whole])
        told = {p: t for run, row in zip(runs, field.decode(runs)) for p, t in zip(run.places, row)}
        assert len(told) == sum(len(r.places) for r in runs)
        assert [told.get(p, OUTSIDE) for p in whole.places] == tags.tolist()


def test_decoding_and_gradient_match_enumeration():
    rng = np.random.default_rng(1)
    runs = stretches("say 1 = b22 or c") + stretches("9")
    model = SecretField(sorted({x for r in runs for fs in r.features for x in fs}))
    model.weights, model.pairs = rng.normal(size=model.weights.shape), rng.normal(size=(3, 3))

    def score(run, tags):
        own = sum(model.weights[model.index[x], t] for fs, t in zip(run.features, tags) for x in fs)
        line = [OUTSIDE, *tags, OUTSIDE]
        return own + sum(model.pairs[a, b] for a, b in zip(line, line[1:]))

    for run in runs:
        ways = list(itertools.product(range(3), repeat=len(run.places)))
        assert model.decode([run])[0].tolist() == list(max(ways, key=lambda w: score(run, w)))
        truth = list(ways[len(ways) // 2])
        value, by_feature, by_pair = model.gradient([run], [truth])
        assert np.isclose(value, score(run, truth) - np.log(sum(np.exp(score(run, w)) for w in ways)))
        for weights, grad in ((model.weights, by_feature), (model.pairs, by_pair)):
            for at in ((0, 0), (1, 2), (2, 1)):
                weights[at] += 1e-5
                assert np.isclose((model.gradient([run], [truth])[0] - value) / 1e-5, grad[at], atol=1e-3)
                weights[at] -= 1e-5
    assert REACH == 2
