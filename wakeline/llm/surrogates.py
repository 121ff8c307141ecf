"""Surrogates for personal data in texts.

E-mail and IP addresses, phone, card and social security numbers, and names are
replaced by invented ones of the same kind and form.  Names are found after a title,
after words that introduce a person, and where a common given name starts them.  A surrogate
follows from a secret key and from the entity however it is written, so it is the
same everywhere in the corpus.  Entities whose surrogates would coincide, or
would equal another real entity, draw again, so different ones stay different.
Surrogates grow as they draw again, so free ones do not run out.  Family and given
names have surrogates of their own, so a person keeps the name under any title,
and where the full or the family name stands alone in the same text.
Family names that are ordinary words too are left there unless a person does or
owns something.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.contamination import with_value
from wakeline.llm.corpus import read_corpus, text_or_empty
from wakeline.session import checkpoint_root

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_IP = rf"(?<![0-9A-Za-z.])(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9A-Za-z]|\.[0-9])"
# Titles before a name, by gender.
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|г-жа"
_MALE = "Mr|Herr|Monsieur|Señor|Sr|Господин|г-н"
_NEUTRAL = "Doctor|Dr|Dra|Professor|Prof|Доктор|Профессор"
_ANY_TITLE = f"{_FEMALE}|{_MALE}|{_NEUTRAL}"
_TITLE = rf"^(?:(?:{_ANY_TITLE})\.? )+"
# Common given names that are not ordinary words too, by gender.
_WOMEN = """Alice Amanda Amy Andrea Angela Anna Anne Barbara Brigitte Camille Carla Carmen Carolina Caroline Catherine Charlotte Chloé Christina Claudia Deborah
Donna Elena Elisabeth Elizabeth Emily Emma Erika Eva Hannah Heather Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Katharina Kathleen Katherine Laura Lauren Léa
Linda Lisa Lucía Margaret Maria María Marie Martha Mary Melissa Michelle Monika Nancy Nicole Olivia Pamela Patricia Petra Rachel Rebecca Sabine Samantha Sandra Sarah
Sharon Sofía Sophia Sophie Stephanie Susan Susanne Ursula Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна""".split()
_MEN = """Adam Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Diego Donald Edward Eric Fernando François George Gregory
Hans Heinrich Henry Jacob Jacques James Jason Javier Jeffrey Jerry John Jonathan José Joseph Joshua Juan Jürgen Karl Kenneth Kevin Klaus Larry Luis Manuel Matthew Michael
Miguel Nicholas Nicolas Pablo Patrick Paul Pedro Peter Philippe Pierre Richard Robert Ronald Samuel Scott Stefan Stephen Steven Thomas Timothy William Wolfgang
Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей""".split()
# What comes before a name that a person gives.
_INTRODUCED = "[Mm]y name is|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут"
_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)*"
_FAMILY = rf"(?: \p{{Lu}}\.)?(?: {_NAME}){{1,2}}"
_GIVEN = rf"(?=\p{{Lu}})(?:{'|'.join(_WOMEN + _MEN)})"
ENTITY = "|".join([
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.)+[A-Za-z]{2,24}",
    _IP,
    r"(?<![0-9A-Za-z+])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    r"(?<![0-9A-Za-z+])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![0-9A-Za-z])",
    r"(?<![0-9A-Za-z+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}(?![0-9A-Za-z])",
    r"(?<![0-9A-Za-z+])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9A-Za-z])",
    rf"(?<![\p{{L}}-])(?:(?:{_ANY_TITLE})\.? )+{_NAME}(?:{_FAMILY})?",
    rf"(?=\p{{Lu}})(?<![\p{{L}}-]){_GIVEN}{_FAMILY}",
    rf"(?=\p{{Lu}})(?<=(?:{_INTRODUCED}) ){_NAME}(?:{_FAMILY})?",
])
# Texts without any of these hold no entity.
_SIGN = rf"[0-9@]|(?:{_ANY_TITLE})\.? \p{{Lu}}|{_GIVEN} \p{{Lu}}|(?:{_INTRODUCED}) \p{{Lu}}"
# Family names that are also months, colours or other words that often start with a capital.
_WORD_NAMES = "april august baker bell black brown bush church cook day field gray green grey hall hill june king lake long march may park price rich rose short stone summer white winter wood young".split()
# What follows a name where it means a person.
_PERSON = r"(?=['’]s\b| (?:agreed|answered|asked|called|explained|has|is|met|rang|replied|said|says|spoke|told|thinks|thought|was|went|who|wrote)\b)"
_HEX = "0123456789abcdef"
# E-mail addresses and numbers keep their length for so many draws; names have no length to keep.
SAME_LENGTH = 4
# Sounds for invented words, one for each hexadecimal digit.
_LATIN = ["ba", "de", "fi", "go", "ha", "ke", "li", "mo", "na", "pe", "ri", "so", "ta", "ve", "wi", "zo"]
_CYRILLIC = ["ба", "де", "фи", "го", "ха", "ке", "ли", "мо", "на", "пе", "ри", "со", "та", "ве", "ви", "зо"]


def kind_of(entity: Column) -> Column:
    """The kind of a detected entity."""
    digits = F.length(F.regexp_replace(entity, "[^0-9]", ""))
    return (
        F.when(entity.contains("@"), "email").when(entity.rlike(f"^{_OCTET}(?:\\.{_OCTET}){{3}}$"), "ip")
        .when(entity.rlike(r"^\p{L}"), "name").when(entity.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), "ssn")
        .when((digits == 16) & ~entity.startswith("+"), "card").otherwise("phone")
    )


def plain_form(kind: Column, entity: Column) -> Column:
    """The entity without the differences in writing that do not change whom it names."""
    return (
        F.when(kind.isin("email", "ip"), F.lower(entity))
        .otherwise(F.regexp_replace(entity, "[^0-9]", ""))
    )


def parts_of(entity: Column, female: Column) -> Column:
    """Kind, plain form and writing of each part that has its own surrogate: given and family name, or the whole entity."""
    part = lambda kind, plain, written: F.struct(kind.alias("kind"), plain.alias("plain"), written.alias("written"))

    def names(words: Column) -> Column:
        family = part(F.lit("family"), F.lower(F.element_at(words, -1)), F.element_at(words, -1))
        given = lambda word: part(F.lit("given"), F.concat(F.when(female, "f ").otherwise("m "), F.lower(word)), word)
        return F.concat(F.transform(F.slice(words, F.lit(1), F.size(words) - 1), given), F.array(family))

    return with_value(kind_of(entity), lambda kind: F.when(
        kind == "name", with_value(F.split(F.regexp_replace(entity, _TITLE, ""), " "), names)).otherwise(F.array(part(kind, plain_form(kind, entity), entity))))


def _is_female(entity: Column) -> Column:
    return entity.rlike(rf"^(?:(?:{_NEUTRAL})\.? )*(?:(?:{_FEMALE})\.? |(?:{'|'.join(_WOMEN)})(?!\p{{L}}))")


def _drawn(key: str, *parts: Column) -> Column:
    """64 hexadecimal digits that follow from the key and the parts."""
    return F.sha2(F.concat_ws("|", F.lit(key), *parts).cast("binary"), 256)


def _luhn(digits: Column) -> Column:
    """The Luhn sum of 16 digits modulo 10: 0 for valid card numbers."""
    doubled = F.transform(F.split(F.substring(digits, 1, 16), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10


def _letters(text: Column, drawn: Column) -> Column:
    """``text`` with other letters and digits in the same places."""
    return F.array_join(F.transform(F.split(text, ""), lambda c, i: with_value(
        F.substring(drawn, i % 64 + 1, F.lit(1)), lambda h: F.when(c.rlike("[0-9]"), F.translate(h, _HEX, "0123456789012345"))
        .when(c.rlike("[a-z]"), F.translate(h, _HEX, "abdegiklmnoprstu")).otherwise(c))), "")


def _word(drawn: Column, sounds: Column, script: Column) -> Column:
    """An invented word of so many sounds, in the script asked for."""
    at = lambda k: F.conv(F.substring(drawn, k, F.lit(1)), 16, 10).cast("int")
    pick = lambda words: F.array_join(F.transform(F.sequence(F.lit(1), F.least(sounds, F.lit(64))), lambda k: F.array(*map(F.lit, words))[at(k)]), "")
    return F.when(script == "Cyrillic", pick(_CYRILLIC)).otherwise(pick(_LATIN))


def surrogate_form(key: str, kind: Column, plain: Column, attempt: Column) -> Column:
    """The plain form of the surrogate of an entity, or part of a name, given in plain form."""
    longer = F.greatest(F.lit(0), attempt - SAME_LENGTH)

    def build(drawn: Column) -> Column:
        domain = F.substring_index(plain, "@", -1)
        host, end = F.regexp_extract(domain, r"^(.*)(\.[a-z]+)$", 1), F.regexp_extract(domain, r"^(.*)(\.[a-z]+)$", 2)
        more = F.substring(F.translate(drawn, _HEX, "abdegiklmnoprstu"), F.lit(33), longer)
        email = F.concat(_letters(F.substring_index(plain, "@", 1), drawn), more, F.lit("@"), with_value(_drawn(key, host), lambda d: _letters(host, d)), end)
        octet = lambda k, size: F.conv(F.substring(drawn, 4 * k + 1, 4), 16, 10).cast("int") % size
        ip = F.concat_ws(".", octet(0, 223) + 1, octet(1, 256), octet(2, 256), octet(3, 254) + 1)
        digits = F.concat(F.substring(plain, 1, 1), F.substring(F.translate(drawn, _HEX, "0123456789012345"), F.lit(2), F.length(plain) - 1 + longer))
        # Exactly one last digit makes a card number valid.
        card = with_value(F.substring(digits, 1, 15), lambda d: F.when(
            _luhn(plain) == 0, F.concat(d, ((10 - _luhn(F.concat(d, F.lit("0")))) % 10).cast("string"))).otherwise(F.substring(digits, 1, 16)))
        script = F.when(plain.rlike(r"\p{IsCyrillic}$"), "Cyrillic").otherwise("Latin")
        female = plain.startswith("f ")
        ending = F.when(script == "Cyrillic", F.when(female, "на").otherwise("н")).otherwise(F.when(female, "na").otherwise("n"))
        given = F.concat(F.substring(plain, 1, 2), _word(drawn, attempt + 3, script), ending)
        return (
            F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "card", card)
            .when(kind == "family", _word(drawn, attempt + 4, script)).when(kind == "given", given).otherwise(digits)
        )

    return with_value(_drawn(key, kind, plain, F.when(attempt > 0, attempt.cast("string"))), build)


def _dressed(kind: Column, entity: Column, surrogate: Column) -> Column:
    """The surrogate in the form in which the entity is written: its capital, spaces, brackets and dashes."""
    digits = F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substring(surrogate, F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), "[^0-9]", "")), F.lit(1))).otherwise(c)), "")
    return (
        F.when(kind.isin("email", "ip"), surrogate)
        .when((kind == "given") & entity.endswith("."), F.concat(F.upper(F.substring(F.substring_index(surrogate, " ", -1), 1, 1)), F.lit(".")))
        .when(kind.isin("family", "given"), F.initcap(F.substring_index(surrogate, " ", -1)))
        .otherwise(F.concat(digits, F.substring(surrogate, F.length(F.regexp_replace(entity, "[^0-9]", "")) + 1, F.length(surrogate))))
    )


def _found(text: Column) -> Column:
    return F.when(text.rlike(_SIGN), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))


def _untitled(names: Column) -> Column:
    """A pattern for all entities and for the full and family names of ``names`` where they stand alone; any case after a capital."""
    full = F.transform(names, lambda n: F.regexp_replace(n, _TITLE, ""))
    family = F.transform(F.transform(full, lambda n: F.substring_index(n, " ", -1)), lambda n: F.when(
        F.lower(n).isin(_WORD_NAMES), F.concat(n, F.lit(_PERSON))).otherwise(n))
    words = F.array_distinct(F.concat(F.filter(full, lambda n: n.contains(" ")), family))
    return F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{N}])(?=\p{Lu})(?iu:"), F.regexp_replace(F.array_join(words, "|"), r"\.", r"\\."), F.lit(r")(?![\p{L}\p{N}])"))


def _redrawn(docs: DataFrame, key: str) -> DataFrame:
    """Entities that must draw again, as ``id`` (kind and plain form), with the ``attempt`` that settles them."""
    entities = (
        docs.select(F.explode(_found(F.col("text"))).alias("entity"))
        .select(F.explode(parts_of(F.col("entity"), _is_female(F.col("entity")))).alias("part"))
        .select("part.kind", "part.plain").distinct().withColumn("attempt", F.lit(0))
    )
    one = Window.partitionBy("kind", "surrogate").orderBy("attempt", "plain")
    while True:
        entities = entities.withColumn("surrogate", surrogate_form(key, F.col("kind"), F.col("plain"), F.col("attempt"))).checkpoint()
        real = entities.select("kind", F.col("plain").alias("surrogate"), F.lit(True).alias("real"))
        judged = entities.withColumn("nth", F.row_number().over(one)).join(real, ["kind", "surrogate"], "left")
        again = (F.col("nth") > 1) | F.col("real").isNotNull()
        judged = judged.select("kind", "plain", (F.col("attempt") + F.when(again, 1).otherwise(0)).alias("attempt"), again.alias("again")).checkpoint()
        entities = judged.drop("again")
        if judged.where("again").isEmpty():
            return entities.where("attempt > 0").select(F.concat_ws(":", "kind", "plain").alias("id"), "attempt")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates for the personal data in ``text``, and ``n_replaced``, how many there are.

    All else in the texts stays as it is; null texts stay null.  Columns other
    than text are kept, but a column ``n_replaced`` is replaced.
    """
    checkpoint_root(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() != "n_replaced"]
    rows = docs.select(*kept).withColumn("__row", F.xxhash64("text"))
    redrawn = _redrawn(docs.select("text"), key)
    # Only texts that hold such an entity get a row here.
    changed = (
        rows.select("__row", F.explode(F.array_distinct(_found(F.col("text")))).alias("entity"))
        .select("__row", F.explode(parts_of(F.col("entity"), _is_female(F.col("entity")))).alias("part"))
        .select("__row", F.concat_ws(":", "part.kind", "part.plain").alias("id")).distinct()
        .join(redrawn, "id").groupBy("__row").agg(F.map_from_entries(F.collect_list(F.struct("id", "attempt"))).alias("__again"))
    )

    def replaced(entity: Column) -> Column:
        def dressed(part: Column) -> Column:
            attempt = F.coalesce(F.try_element_at("__again", F.concat_ws(":", part["kind"], part["plain"])), F.lit(0))
            return _dressed(part["kind"], part["written"], surrogate_form(key, part["kind"], part["plain"], attempt))
        # A name that does not tell its gender has that of the same name where it does.
        female = _is_female(entity) | F.exists("__names", lambda n: _is_female(n) & F.lower(n).endswith(F.concat(F.lit(" "), F.lower(entity))))
        return F.concat(F.regexp_extract(entity, f"({_TITLE})", 1), F.array_join(F.transform(parts_of(entity, female), dressed), " "))

    named = F.size("__names") > 0
    between = F.when(named, F.split("text", F.col("__pattern"), -1)).otherwise(F.split("text", ENTITY, -1))
    rewritten = F.array_join(F.concat(F.flatten(F.zip_with(
        F.slice(between, 1, F.size("__found")), F.transform("__found", replaced), lambda a, b: F.array(a, b))), F.slice(between, -1, 1)), "")
    return (
        rows.join(changed, "__row", "left").withColumn("__found", _found(F.col("text")))
        .withColumn("__names", F.filter("__found", lambda n: kind_of(n) == "name"))
        .withColumn("__pattern", F.when(named, _untitled(F.col("__names"))))
        .withColumn("__found", F.when(named, F.regexp_extract_all("text", F.col("__pattern"), F.lit(0))).otherwise(F.col("__found")))
        .withColumn("text", F.when(F.size("__found") > 0, rewritten).otherwise(F.col("text")))
        .select(*kept, F.greatest(F.lit(0), F.coalesce(F.size("__found"), F.lit(0))).alias("n_replaced"))
    )


def private_documents(spark: SparkSession, tables_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with surrogates for personal data; ``n_chars`` is the new length."""
    docs = with_surrogates(read_corpus(spark, tables_dir, "documents"), key)
    return docs.withColumn("n_chars", F.length(text_or_empty("text")).cast("long"))
