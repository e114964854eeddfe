"""Personal data replaced by keyed surrogates of the same kind and form.

Mail addresses, phone and card numbers, network addresses, keys and names after
a form of address are found by pattern.  All spellings of one entity get the
same surrogate everywhere, two entities never share one, and nobody can compute
it without the key.  Digits stand for digits, letters for letters; names keep
gender and script.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import documents, staging

# Only for trial runs: surrogates are as secret as the key they are made with.
TRIAL_KEY = "trial"

# Forms of address, by the gender and script of the names that follow them.
TITLES = {
    ("female", "latin"): ("Mrs", "Ms", "Frau", "Señora", "Madame"),
    ("male", "latin"): ("Mr", "Herr", "Señor", "Monsieur"),
    ("female", "cyrillic"): ("госпожа", "Госпожа"),
    ("male", "cyrillic"): ("господин", "Господин"),
}
# Surrogate first names, by gender and script.
FIRST_NAMES = {
    ("female", "latin"): ("Ada", "Clara", "Dora", "Elsa", "Flora", "Greta", "Hanna", "Ida", "Julia",
                          "Karla", "Lena", "Maria", "Nora", "Paula", "Rosa", "Vera"),
    ("male", "latin"): ("Adam", "Bruno", "Carlo", "David", "Emil", "Felix", "Georg", "Hugo", "Ivan",
                        "Jonas", "Karl", "Leo", "Martin", "Oscar", "Paul", "Viktor"),
    ("female", "cyrillic"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"),
    ("male", "cyrillic"): ("Антон", "Борис", "Глеб", "Егор", "Иван", "Максим", "Олег", "Павел"),
}
# Syllables that surrogate family names are made of, by script: beginnings, middles, ends.
SYLLABLES = {
    "latin": (("Bar", "Cor", "Dan", "Fal", "Gar", "Hol", "Kel", "Lan", "Mar", "Nor", "Pel", "Ras", "Sel", "Tor", "Val", "Wes"),
              ("a", "be", "de", "e", "i", "ka", "le", "li", "ma", "ne", "o", "ra", "ri", "sa", "ta", "vi"),
              ("berg", "dal", "der", "feld", "ford", "ley", "lin", "man", "mer", "nell", "net", "rin", "sen", "son", "ton", "wick")),
    "cyrillic": (("Бар", "Вол", "Гор", "Дан", "Зар", "Кал", "Лун", "Мар"),
                 ("а", "е", "и", "о", "ба", "ве", "ло", "ри"),
                 ("венко", "дич", "зин", "кевич", "ленко", "мин", "ров", "шин")),
}

_ALL_TITLES = "|".join(t for titles in TITLES.values() for t in titles)
# What each kind looks like, in the order in which kinds are tried.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "phone": r"(?:(?<![\w+])\+\d{1,3}[ .-]?)?(?<!\d)\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)",
    "card": r"(?<![\w.-])\d{4}(?:[ -]?\d{4}){3}(?!\w)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)",
    "key": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
    "secret": r"(?<!\w)(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?!\w)",
    "person": rf"(?<!\w)(?:{_ALL_TITLES})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
ENTITY = "|".join(PATTERNS.values())
# A text without any of this has no entity; the quick test spares it the patterns.
SIGN = rf"[0-9@]|\b(?:{_ALL_TITLES})\b"
# Later tries may reuse a value that some text holds, and mail surrogates grow by letters, so that
# small value spaces don't run out.
FRESH_TRIES = 4


def _number(seed: Column, i: Column | int) -> Column:
    """The i-th of the numbers from 0 to 4095 that a seed of 128 hex digits holds."""
    at = F.pmod(F.lit(i) * 3 if isinstance(i, int) else i * 3, F.lit(125)) + 1
    return F.conv(F.substring(seed, at, F.lit(3)), 16, 10).cast("int")


def _pick(words: tuple[str, ...], number: Column) -> Column:
    return F.get(F.array(*[F.lit(w) for w in words]), F.pmod(number, F.lit(len(words))))


def _alike(text: Column, seed: Column, letters: int = 26) -> Column:
    """Another text of the same form: digits for digits, lower-case letters for letters."""
    return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.pmod(_number(seed, i), F.lit(10)).cast("string")).when(
        c.rlike("[a-z]"), F.char(F.pmod(_number(seed, i), F.lit(letters)) + 97)).otherwise(c)), "")


def entities(values: DataFrame) -> DataFrame:
    """Kind and identity of each distinct ``value``: ``kind``, ``entity``, ``form``.

    ``entity`` is the same for all spellings; ``form`` is the part of it that a
    surrogate replaces.
    """
    value = F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    country = F.regexp_extract(value, r"^\+(\d{1,3})[ .(-]", 1)
    title = F.regexp_extract(value, rf"^(?:{_ALL_TITLES})", 0)
    group = F.coalesce(*[F.when(title.isin(*titles), f"person {gender} {script}")
                         for (gender, script), titles in TITLES.items()])
    whole = {kind: F.regexp_like(value, F.lit(f"^(?:{p})$")) for kind, p in PATTERNS.items()}
    kind = F.coalesce(*[F.when(test, group if k == "person" else F.lit(k)) for k, test in whole.items()])
    name = F.regexp_replace(value, rf"^(?:{_ALL_TITLES})\.? ", "")
    return values.withColumn("kind", kind).withColumn("entity", F.when(
        F.col("kind") == "phone", F.concat(country, F.lit(" "), F.expr("substring(%s, length(%s) + 1)" % (
            "regexp_replace(value, '[^0-9]', '')",
            "regexp_extract(value, '^\\\\+([0-9]{1,3})[ .(-]', 1)")))).when(
        F.col("kind").isin("card", "social"), digits).when(
        F.col("kind").startswith("person"), name).when(
        F.col("kind") == "address", value).otherwise(F.lower(value))).withColumn(
        "form", F.when(F.col("kind") == "email", F.substring_index("entity", "@", 1)).otherwise(F.col("entity")))


def _candidate(key: str, attempt: int) -> Column:
    """The surrogate of ``form`` on a given try."""
    seed, form = F.col("seed"), F.col("form")
    choices = [
        F.when(F.col("kind") == "phone", F.concat(
            F.substring_index(form, " ", 1), F.lit(" "), _alike(F.substring_index(form, " ", -1), seed))),
        F.when(F.col("kind") == "address", F.concat_ws(".", *[
            (F.pmod(_number(seed, i), F.lit(254)) + 1).cast("string") for i in range(4)])),
        F.when(F.col("kind") == "key", F.concat(F.lit("akia"), _alike(F.expr("substring(form, 5)"), seed))),
        F.when(F.col("kind") == "secret", _alike(form, seed, letters=6)),
    ]
    for (gender, script), first in FIRST_NAMES.items():
        def family(at: int, script: str = script) -> Column:
            return F.concat(*[_pick(part, _number(seed, at + i)) for i, part in enumerate(SYLLABLES[script])])
        name = F.concat_ws("-", *[family(1 + 4 * i) for i in range(1 + attempt // 2)])
        choices.append(F.when(F.col("kind") == f"person {gender} {script}", F.when(
            form.contains(" "), F.concat(_pick(first, _number(seed, 0)), F.lit(" "), name)).otherwise(name)))
    grown = F.lit("a" * 2 * max(0, attempt - FRESH_TRIES + 1))
    choices.append(F.when(F.col("kind") == "email", _alike(F.concat(form, grown), seed)))
    return F.coalesce(*choices, _alike(form, seed))


def assign(found: DataFrame, key: str, tables) -> DataFrame:
    """A distinct surrogate for each distinct ``kind`` and ``entity``.

    An entity whose candidate is taken, or is itself found in the texts, tries
    again with the next seed; the smallest entity keeps a contested one.
    """
    todo, assigned, attempt = found.select("kind", "entity", "form").distinct(), None, 0
    todo = tables.stage(todo, "entities")
    real = todo.select("kind", F.col("form").alias("candidate"))
    while True:
        seeded = todo.withColumn("seed", F.sha2(F.concat_ws(
            "\n", F.lit(key), "kind", "entity", F.lit(str(attempt))), 512))
        tried = seeded.select("kind", "entity", "form", _candidate(key, attempt).alias("candidate"))
        won = tried.groupBy("kind", "candidate").agg(F.min("entity").alias("entity"))
        if attempt < FRESH_TRIES:
            won = won.join(real, ["kind", "candidate"], "left_anti")
        if assigned is not None:
            won = won.join(assigned, ["kind", "candidate"], "left_anti")
        won = tables.stage(won.select("kind", "candidate", "entity"), f"surrogates-{attempt}")
        assigned = won if assigned is None else assigned.unionByName(won)
        todo = todo.join(won, ["kind", "entity"], "left_anti")
        if todo.isEmpty():
            return assigned
        attempt += 1


def _written_like(value: Column, surrogate: Column) -> Column:
    """The surrogate's letters and digits in the places, and with the capitals, of the value's."""
    symbols = F.regexp_replace(surrogate, "[^a-z0-9]", "")
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike("[A-Za-z0-9]"), F.when(c.rlike("[A-Z]"), F.upper(_symbol(symbols, value, i)))
        .otherwise(_symbol(symbols, value, i))).otherwise(c)), "")


def _symbol(symbols: Column, value: Column, i: Column) -> Column:
    before = F.char_length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), "[^A-Za-z0-9]", ""))
    return F.substring(symbols, before, F.lit(1))


def spelled(found: DataFrame, assigned: DataFrame) -> DataFrame:
    """The text that takes each ``value``'s place: ``value``, ``surrogate``."""
    value, candidate = F.col("value"), F.col("candidate")
    domain = F.concat(F.lit("@example."), _pick(("com", "net", "org"), F.pmod(F.xxhash64("entity"), F.lit(3)).cast("int")))
    shouted = F.upper(value) == value
    local = F.substring_index(value, "@", 1)
    more = F.expr("substring(candidate, length(substring_index(value, '@', 1)) + 1)")
    return found.join(assigned, ["kind", "entity"]).select("value", F.when(
        F.col("kind") == "email", F.concat(
            _written_like(local, F.expr("left(candidate, length(substring_index(value, '@', 1)))")),
            F.when(shouted, F.upper(more)).otherwise(more),
            F.when(shouted, F.upper(domain)).otherwise(domain))).when(
        F.col("kind").startswith("person"), F.concat(
            F.regexp_extract(value, rf"^(?:{_ALL_TITLES})\.? ", 0), candidate)).when(
        F.col("kind") == "address", candidate).otherwise(_written_like(value, candidate)).alias("surrogate"))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """The documents with every entity in ``text`` replaced; all other columns stay as they are.

    Rows keep their number, repeated ones too; null and empty texts stay so.
    Texts without an entity are read and passed on.  The others are stored
    once, and only their entities are joined and grouped.
    """
    tables = staging(docs.sparkSession, "surrogates")
    has_entity = F.coalesce(F.col("text").rlike(SIGN) & F.col("text").rlike(ENTITY), F.lit(False))
    affected = tables.stage(docs.filter(has_entity).select(
        F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row"),
        F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)).alias("values")), "affected")
    places = affected.select("row_id", F.posexplode("values").alias("at", "value"))
    found = tables.stage(entities(places.select("value").distinct()), "values")
    replacements = spelled(found, assign(found, key, tables))
    by_row = places.join(replacements, "value").groupBy("row_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "surrogate"))).alias("new"))
    between = F.split(F.col("row.text"), ENTITY, -1)
    text = F.array_join(F.flatten(F.zip_with(between, F.col("new.surrogate"), lambda part, surrogate: F.array(
        part, F.coalesce(surrogate, F.lit(""))))), "")
    changed = affected.join(by_row, "row_id").select(F.col("row").withField("text", text).alias("row")).select("row.*")
    return docs.filter(~has_entity).unionByName(changed)


def surrogate_documents(spark: SparkSession, source_dir: str, key: str = TRIAL_KEY) -> DataFrame:
    """All documents with surrogates for personal data."""
    return replace_entities(documents(spark, source_dir), key)
