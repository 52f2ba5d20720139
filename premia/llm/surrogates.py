"""Replace personal data by surrogates that keep its type, form, script and gender.

Detected values (e-mail addresses, telephone, card and identity numbers, IP
addresses, names after a form of address) are replaced by values drawn with a
secret key.  The same value has the same surrogate everywhere, so references
between documents survive.  Digits become digits, letters letters of the same
script and case, vowels vowels; a given name becomes one of the same gender.
Given and family names have surrogates of their own, so "Mr Smith" and "Mrs Jane
Smith" keep sharing a name, and a document that addresses somebody by name has
that name replaced wherever else it stands in the document.
Two values never share a surrogate and no surrogate is itself a detected
value: each round of draws is checked across all documents, and values that
clash draw again.  After a few draws surrogates get longer than their values,
so short forms that are all taken (such as names of two letters) don't end the
supply.

Everything is expressed in built-in column functions.  Defined cases: a null
text stays null; a document without detected values keeps its text unchanged;
extra columns stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.llm.rows import change_rows, with_row_key
from premia.session import stage

FEMALE_TITLES, MALE_TITLES, OTHER_TITLES = r"Mrs|Ms|Miss|Frau|Mme|Sra|Г-жа", r"Mr|Herr|M|Sr|Г-н", r"Dr|Prof"
FEMALE_ENDINGS = "(?:[aая]|ce|ie|ne)$"  # the guess where the form of address doesn't tell
NAME = r"\p{Lu}\p{Ll}\p{L}*+"
PATTERNS = {
    # Of the greatest lengths that addresses can have, so long runs of such characters cost linear time.
    "email": r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,126}+",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}"
             r"|(?<![0-9-])[0-9]{3}-[0-9]{3}-[0-9]{4}(?![0-9-])",
    "number": r"(?<![0-9-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7})(?![0-9-])",
    "name": rf"\b(?:{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES})\.? {NAME}(?: {NAME})?",
}
ANY = "|".join(pattern for kind, pattern in PATTERNS.items() if kind != "name")
ANY_OR_NAME = rf"{ANY}|(?<!\p{{L}}){NAME}"  # for texts that address somebody by name

# Given names by script and gender.
GIVEN = {
    ("latin", True): "Anna Clara Elena Emma Irene Julia Laura Lucia Maria Nina Paula Rosa Sara Sofia Teresa Vera".split(),
    ("latin", False): "Adam Bruno David Felix Hugo Ivan Jonas Leo Lukas Marco Martin Oscar Paul Simon Thomas Victor".split(),
    ("cyrillic", True): "Анна Вера Галина Дарья Елена Ирина Мария Нина Ольга Софья".split(),
    ("cyrillic", False): "Антон Борис Виктор Глеб Иван Лев Максим Олег Павел Роман".split(),
}
LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
           "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщъь", "АЕИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩЪЬ",
           "αεηιουωάέήίόύώ", "βγδζθκλμνξπρσςτφχψ", "ΑΕΗΙΟΥΩΆΈΉΊΌΎΏ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ", "áéíóúàèùâêôäöü", "0123456789"]
LATIN = LETTERS[1], LETTERS[3]  # what letters of no list above become, small and capital
MATCHING_LENGTH = 3             # draws before surrogates get longer


def _draw(seed: Column, at: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(seed, at), F.lit(size)).cast("int")


def _same_form(value: Column, seed: Column, extra: int) -> Column:
    """Every letter and digit replaced by a drawn one of its kind, with ``extra`` more at the end; all else stays."""
    value = F.translate(F.concat(value, F.repeat(F.substring(value, -1, 1), F.lit(extra))), "ёЁ", "еЕ")

    def letter(c: Column, i: Column) -> Column:
        drawn = lambda kind: F.substring(F.lit(kind), _draw(seed, i, len(kind)) + 1, F.lit(1))
        small, capital = map(drawn, LATIN)
        out = F.when(c.rlike(r"\p{Lu}"), capital).when(c.rlike(r"\p{L}"), small).otherwise(c)
        for kind in LETTERS:
            out = F.when(F.lit(kind).contains(c), drawn(kind)).otherwise(out)
        return out
    return F.array_join(F.transform(F.split(value, ""), letter), "")


def _given_name(value: Column, seed: Column, extra: int) -> Column:
    """For ``female NAME`` or ``male NAME``: a name of that gender and the same script, longer by ``extra`` letters."""
    gender, name = F.substring_index(value, " ", 1), F.substring_index(value, " ", -1)
    drawn = _same_form(name, seed, extra)
    for (script, female), names in GIVEN.items():
        fits = name.rlike("[А-я]" if script == "cyrillic" else "[A-Za-z]") & (gender == ("female" if female else "male"))
        listed = F.get(F.array(*map(F.lit, names)), _draw(seed, F.lit(-1), len(names)))
        more = _same_form(F.lit(("н" if script == "cyrillic" else "n") * extra), seed, 0) if extra else F.lit("")
        drawn = F.when(fits, F.concat(listed, more)).otherwise(drawn)
    return F.concat_ws(" ", gender, drawn)


def _family_name(value: Column, seed: Column, extra: int) -> Column:
    """For a form of address and a name: the form of address stays."""
    return F.concat_ws(" ", F.substring_index(value, " ", 1), _same_form(F.substring_index(value, " ", -1), seed, extra))


def surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """The surrogate that ``key`` draws for a value at the given attempt."""
    seed = F.sha2(F.concat_ws("\x00", F.lit(key), kind, value, F.lit(str(attempt))), 256)
    extra = max(0, attempt + 1 - MATCHING_LENGTH)
    octets = F.array_join(F.transform(F.array(*map(F.lit, range(4))), lambda i: (_draw(seed, i, 254) + 1).cast("string")), ".")
    fixed = F.regexp_extract(value, r"^\+[0-9]{1,3}|^", 0)            # country code
    domain = F.regexp_extract(value, r"\.[A-Za-z0-9-]+$", 0)          # top-level domain
    return (F.when(kind == "email", F.concat(_same_form(F.regexp_replace(value, r"\.[A-Za-z0-9-]+$", ""), seed, extra), domain))
            .when(kind == "ip", octets).when(kind == "name", _family_name(value, seed, extra))
            .when(kind == "given", _given_name(value, seed, extra))
            .when(kind == "phone", F.concat(fixed, _same_form(F.regexp_replace(value, r"^\+[0-9]{1,3}", ""), seed, extra)))
            .otherwise(_same_form(value, seed, extra)))


def _kind(value: Column) -> Column:
    out = F.lit("number")
    for kind, pattern in reversed(PATTERNS.items()):
        out = F.when(value.rlike(f"^(?:{pattern})$"), F.lit(kind)).otherwise(out)
    return F.when(value.rlike("^(?:fe)?male "), F.lit("given")).otherwise(out)


def draw_surrogates(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct ``value``: columns ``value, kind, surrogate``, one to one."""
    waiting = stage(values.select("value").distinct().withColumn("kind", _kind(F.col("value"))), "personal-values")
    taken, done, attempt = waiting.select(F.col("value").alias("surrogate")), None, 0
    while not waiting.isEmpty():
        drawn = stage(waiting.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key, attempt))
                      .join(taken, "surrogate", "left_anti"), "drawn-surrogates")
        won = drawn.groupBy("surrogate").agg(F.min(F.struct("value", "kind")).alias("v")).select("v.value", "v.kind", "surrogate")
        won = stage(won, "surrogates")
        done = won if done is None else done.union(won)
        taken = taken.union(won.select("surrogate"))
        waiting = stage(waiting.join(won.select("value"), "value", "left_anti"), "personal-values")
        attempt += 1
    return waiting.withColumn("surrogate", F.col("value")) if done is None else done


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``, how many values each document had."""
    return change_rows(docs, lambda rows: _replaced(rows, key))


def _name_parts(address: Column) -> Column:
    """The names after a form of address, each with the value that its surrogate is drawn for."""
    names = F.split(address, " ")
    family, given = F.get(names, F.size(names) - 1), F.get(names, F.lit(1))
    titled = lambda titles: address.rlike(f"^(?:{titles})\\b")
    female = titled(FEMALE_TITLES) | (titled(OTHER_TITLES) & given.rlike(FEMALE_ENDINGS))
    part = lambda word, value: F.struct(word.alias("word"), value.alias("value"))
    both = F.array(part(family, F.concat(F.lit("Mr "), family)),
                   part(given, F.concat(F.when(female, "female ").otherwise("male "), given)))
    return F.slice(both, 1, F.size(names) - 1)


def _replaced(docs: DataFrame, key: str) -> DataFrame:
    rows = with_row_key(docs)
    every = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    has_names = F.col("text").rlike(PATTERNS["name"])
    found = stage(rows.select("row_key", F.when(has_names, every(ANY_OR_NAME)).otherwise(every(ANY)).alias("values"),
                              F.when(has_names, every(PATTERNS["name"])).otherwise(F.array().cast("array<string>")).alias("addressed"))
                  .filter(F.size("values") > 0), "personal-data")
    others = F.transform(F.filter("values", lambda v: ~v.rlike(f"^{NAME}$")), lambda v: F.struct(v.alias("word"), v.alias("value")))
    parts = F.flatten(F.transform("addressed", _name_parts))
    each = found.select("row_key", F.explode(F.array_distinct(F.concat(others, parts))).alias("part")).select("row_key", "part.*")
    # A word that is both a family and a given name in one document counts as the former there.
    word = F.when(F.col("value") == F.col("word"), F.col("surrogate")).otherwise(F.substring_index("surrogate", " ", -1))
    drawn = (each.join(draw_surrogates(each, key), "value").groupBy("row_key")
             .agg(F.array_sort(F.collect_list(F.struct("word", "value", word.alias("surrogate")))).alias("_drawn")))
    first = F.filter("_drawn", lambda d, i: (i == 0) | (d.word != F.get("_drawn", F.greatest(i - 1, F.lit(0))).word))
    drawn = drawn.select("row_key", F.map_from_entries(F.transform(first, lambda d: F.struct(d.word, d.surrogate))).alias("_names"))
    names = found.select("row_key", F.col("values").alias("_values"), (F.size("addressed") > 0).alias("_named")).join(drawn, "row_key")
    between = F.when(F.col("_named"), F.split("text", ANY_OR_NAME)).otherwise(F.split("text", ANY))

    def after(i: Column) -> Column:
        value = F.get("_values", i)
        return F.coalesce(F.element_at("_names", value), value, F.lit(""))

    text = F.array_join(F.transform(between, lambda x, i: F.concat(x, after(i))), "")
    replaced = F.size(F.filter("_values", lambda v: F.map_contains_key("_names", v)))
    return (rows.join(names, "row_key", "left")
            .withColumn("text", F.when(F.col("_values").isNotNull(), text).otherwise(F.col("text")))
            .withColumn("n_replaced", F.when(F.col("_values").isNotNull(), replaced).otherwise(0).cast("bigint"))
            .select(*docs.columns, "n_replaced"))
