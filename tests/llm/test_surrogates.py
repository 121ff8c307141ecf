import re

from pyspark.sql import functions as F

from wakeline.llm.surrogates import private_documents, surrogate_form, with_surrogates

# All people, addresses and numbers here are made up for the tests.
ENTITY = re.compile(r"[\w.]+@[\w.]+\.[a-z]+|\+1 \(\d{3}\) \d{3}-\d{4}|(?<![\w.])\d{16}(?!\w)|(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w)")


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()]
    return sum(sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(digits)) % 10 == 0


def test_all_documents_lose_their_entities_and_nothing_else(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        forth, back, count = {}, {}, 0
        for r in private_documents(spark, folder).collect():
            old, new = texts[r.doc_id], r.text
            if old is None:
                assert new is None
                continue
            before, after = ENTITY.findall(old), ENTITY.findall(new)
            assert len(before) == len(after) == r.n_replaced and ENTITY.split(old) == ENTITY.split(new)
            count += len(before)
            for a, b in zip(before, after):
                assert forth.setdefault(a, b) == b and back.setdefault(b, a) == a and a != b
        assert count > 20 and not set(forth) & set(back)


def test_forms_are_kept_and_one_entity_has_one_surrogate(spark):
    texts = ["Call +1 (988) 555-2485, or +19885552485.", "Card 4111-1111-1111-1111 or 4111111111111111", "Mrs. Anna Miller met Mr Miller and г-жа Анна Петрова",
             "SSN 123-45-6789; Bo.B7@Mail.example.com = bo.b7@mail.example.com", "v 1.2.3.4.5, 12345678901234567, a1b2@", None, "", "10.0.0.1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS n_replaced", "2 AS id", "3 AS kind")
    got = [r.text for r in with_surrogates(docs, "k").orderBy("doc_id").collect()]
    spaced, joined = re.fullmatch(r"Call (\+1 \(\d{3}\) \d{3}-\d{4}), or (\+1\d{10})\.", got[0]).groups()
    assert re.sub(r"\D", "", spaced) == joined[1:] != "19885552485"
    dashed, plain = re.fullmatch(r"Card (\d{4}(?:-\d{4}){3}) or (\d{16})", got[1]).groups()
    assert dashed.replace("-", "") == plain and luhn(plain) and plain != "4111111111111111"
    names = re.fullmatch(r"Mrs\. [A-Z][a-z]+na ([A-Z][a-z]+) met Mr ([A-Z][a-z]+) and г-жа [А-Я][а-я]+на [А-Я][а-я]+", got[2])
    assert names and names[1] == names[2] != "Miller"
    one, two = re.fullmatch(r"SSN \d{3}-\d{2}-\d{4}; (\S+) = (\S+)", got[3]).groups()
    assert one == two and re.fullmatch(r"[a-z]{2}\.[a-z]\d@[a-z]{4}\.[a-z]{7}\.com", one)
    assert got[4:7] == texts[4:7] and got[7] != "10.0.0.1"
    assert with_surrogates(docs.limit(0), "k").count() == 0
    assert got != [r.text for r in with_surrogates(docs, "other").orderBy("doc_id").collect()]


def test_surrogates_that_coincide_are_drawn_again(spark):
    numbers = [f"{k:03}-{k % 90 + 10}-{k:04}" for k in range(100, 130)]
    plain = spark.createDataFrame([(n.replace("-", ""),) for n in numbers], "p string")
    drawn = [r.s for r in plain.select(surrogate_form("k", F.lit("ssn"), F.col("p"), F.lit(0)).alias("s")).collect()]
    # A real number that equals the first draw of another one forces that one to draw again.
    taken = f"{drawn[0][:3]}-{drawn[0][3:5]}-{drawn[0][5:]}"
    docs = spark.createDataFrame([(n,) for n in [*numbers, taken]], "text string")
    got = [r.text for r in with_surrogates(docs, "k").collect()]
    assert len(set(got)) == 31 and taken not in got


def test_names_never_run_out(spark):
    # More family names than there are invented words of four sounds.
    names = spark.range(70_000).selectExpr("concat('X', translate(lpad(id, 5, '0'), '0123456789', 'abcdefghij')) AS name")
    got = with_surrogates(names.selectExpr("concat('Mr ', name, ', Mrs ', name) AS text"), "k").selectExpr("split(text, ', ') AS t")
    got = got.selectExpr("substring(t[0], 4) AS mr", "substring(t[1], 5) AS mrs").collect()
    assert len({r.mr for r in got}) == 70_000 and all(r.mr == r.mrs for r in got)


def test_names_without_a_title_are_replaced_too(spark):
    text = "Smith rang. Mrs Jane Smith called; Jane Smith said SMITH's smith is Smithson."
    (row,) = with_surrogates(spark.createDataFrame([(text,), ], "text string"), "k").collect()
    found = re.fullmatch(r"(\w+) rang\. Mrs (\w+na) (\w+) called; (\w+) (\w+) said (\w+)'s smith is Smithson\.", row.text)
    assert found and found[1] == found[3] == found[5] == found[6] != "Smith" and found[2] == found[4] != "Jane" and row.n_replaced == 4


def test_months_and_colours_stay_beside_people_of_that_name(spark):
    texts = ["Mrs May spoke in May 2024. Later May said no.", "Mr Brown likes Brown bears; Brown's dog and Tom Brown do not.", "Mr Tom Brown saw Tom Brown."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in with_surrogates(docs, "k").orderBy("doc_id").collect()]
    may = re.fullmatch(r"Mrs (\w+) spoke in May 2024\. Later (\w+) said no\.", got[0])
    brown = re.fullmatch(r"Mr (\w+) likes Brown bears; (\w+)'s dog and Tom Brown do not\.", got[1])
    assert may and may[1] == may[2] != "May" and brown and brown[1] == brown[2] != "Brown" and "Brown" not in got[2]


def test_names_are_found_without_a_title_and_as_a_whole(spark):
    name = r"[A-Z][a-z]+"
    wanted = [
        ("Dr. John Smith saw Alice Jones. Jones smiled.", rf"Dr\. ({name}) ({name}) saw ({name}na) ({name})\. \4 smiled\."),
        ("Prof. Dr. Anna Miller-Hay and Mr O'Brien", rf"Prof\. Dr\. {name}na {name} and Mr {name}"),
        ("Mr John F. Kennedy, John F. Kennedy", rf"Mr ({name} [A-Z]\. {name}), \1"),
        ("Hi, my name is Zoltan Kovacs.", rf"Hi, my name is {name} {name}\."),
        ("Меня зовут Иван Петров.", r"Меня зовут [А-Я][а-я]+н [А-Я][а-я]+\."),
    ]
    plain = ["The White House and New York Times said so.", "Anna said hello to Peter.", "my name is on the list", "Doctor who? Paul, Minister."]
    docs = spark.createDataFrame(list(enumerate([*(t for t, _ in wanted), *plain])), "doc_id long, text string")
    got = [r.text for r in with_surrogates(docs, "k").orderBy("doc_id").collect()]
    for (text, form), new in zip(wanted, got):
        assert re.fullmatch(form, new), new
        assert not {w for w in re.findall(r"\w{4,}", text) if w[0].isupper()} & set(re.findall(r"\w+", new)) - {"Prof", "Меня"}
    assert got[len(wanted):] == plain
