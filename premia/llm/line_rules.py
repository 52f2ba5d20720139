"""Quality rules for documents, led by how many documents of a host share a line.

Lines such as menus, banners and footers stand in a large part of a host's
documents.  Every line is normalised (lower case, digits as 0, white
space runs as one space) and hashed; per host the distinct texts that hold it
are counted, so exact copies of a document count once.  A line above the
limits is removed wherever it stands, except in the first document that has
it, so no content is lost altogether.  A document left with too little is
rejected, as are very short and highly repetitive ones.

Everything is expressed in built-in column functions.  Defined cases: a null
text has no words and is rejected; a null source is a host of its own; extra
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.llm.rows import change_rows, keyed_by_row, report_rows, with_row_key
from premia.session import stage

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
LINE_MIN_DOCUMENTS = 10    # a line in fewer documents is never common
LINE_MAX_SHARE = 0.02      # above this share of its host's documents a line is common
MIN_SHARE_LEFT = 0.3       # a document that keeps less of its words is depleted


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, "[ \\x09-\\x0D]+"), "")


def _plain(line: Column) -> Column:
    """A line's normalised text: its words in lower case with digits as 0, one space between them."""
    spaced = F.regexp_replace(line, "[ \\x09-\\x0D]{2,}|[\\x09-\\x0D]", " ")
    return F.lower(F.trim(F.regexp_replace(spaced, "[0-9]+", "0")))


def text_measures(docs: DataFrame) -> DataFrame:
    """Per document: words, their characters, symbols, repeated lines and words in repeated runs of three.

    Where some run repeats, the runs are sorted by their hash, so that equal
    ones stand side by side and none is searched for.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\x09-\\x0D]"))
    df = docs.select("doc_id", _words(text).alias("words"), lines.alias("lines"),
                     F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).alias("n_symbols"))
    word = lambda i: F.get("words", i)
    runs = F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2))))
    df = df.select("doc_id", F.size("words").cast("bigint").alias("n_words"),
                   F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
                   F.col("n_symbols").cast("bigint"),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
                   runs.alias("runs"))
    placed = F.transform("runs", lambda x, i: F.struct(x.alias("run"), i.alias("at")))
    df = df.withColumn("runs", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(placed)))
    equal = lambda x, i: F.coalesce(F.get("runs", i)["run"] == x["run"], F.lit(False))
    twice = F.filter("runs", lambda x, i: equal(x, i - 1) | equal(x, i + 1))
    df = df.withColumn("at", F.sort_array(F.transform(twice, lambda x: x["at"])))
    # Each repeated run covers three words, less what the next one covers too.
    covered = F.transform("at", lambda a, i: F.least(F.lit(3), F.coalesce(F.get("at", i + 1) - a, F.lit(3))))
    total = F.aggregate(covered, F.lit(0), lambda s, x: s + x)
    return df.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                     F.coalesce(total, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def document_lines(docs: DataFrame) -> DataFrame:
    """The distinct normalised lines of every document, with the words they hold there in all."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), F.xxhash64(text).alias("copy"),
                       F.transform(F.split(text, "\n"), _plain).alias("lines"))
    # The outer form, as for the inner one Spark would first filter on the size of ``lines`` and so build it twice.
    rows = rows.select("doc_id", "host", "copy", F.explode_outer("lines").alias("line")).filter("line <> ''")
    words = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    rows = rows.select("doc_id", "host", "copy", F.xxhash64("line").alias("line"), words.alias("words"))
    return rows.groupBy("doc_id", "host", "copy", "line").agg(F.sum("words").alias("words"))


def common_lines(lines: DataFrame) -> DataFrame:
    """Lines above the limits: ``host``, ``line`` and the first document that holds it."""
    texts = lines.groupBy("host", "line").agg(F.count_distinct("copy").alias("n"))
    firsts = lines.groupBy("host", "line").agg(F.min("doc_id").alias("first_doc"))
    hosts = lines.select("host", "copy").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("texts"))
    above = (F.col("n") >= LINE_MIN_DOCUMENTS) & (F.col("n") > LINE_MAX_SHARE * F.col("texts"))
    return texts.filter(F.col("n") >= LINE_MIN_DOCUMENTS).join(hosts, "host").filter(above).join(
        firsts, ["host", "line"]).select("host", "line", "first_doc")


def removed_lines(docs: DataFrame) -> DataFrame:
    """Per document that loses lines: ``doc_id``, their hashes ``gone`` and the words they hold."""
    lines = stage(document_lines(docs), "document-lines")
    common = stage(common_lines(lines), "common-lines")
    return (lines.join(common, ["host", "line"]).filter(F.col("doc_id") > F.col("first_doc"))
            .groupBy("doc_id").agg(F.collect_list("line").alias("gone"), F.sum("words").alias("n_common_words")))


def _with_verdict(measures: DataFrame, removed: DataFrame) -> DataFrame:
    repeated = F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words")
    left = F.col("n_words") - F.col("n_common_words")
    return (measures.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeated)
            .join(removed, "doc_id", "left").fillna(0, ["n_common_words"])
            .withColumn("kept", ~F.col("base_failed") & (left >= MIN_SHARE_LEFT * F.col("n_words"))))


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its measures, the words lost to common lines and the verdict ``kept``."""
    return report_rows(docs.select("doc_id", "text", "source"), _judged)


def _judged(docs: DataFrame) -> DataFrame:
    judged = _with_verdict(text_measures(docs), removed_lines(docs).drop("gone"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", F.col("n_common_words").cast("bigint"))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, in the columns of ``docs``, without the lines that their host repeats."""
    return change_rows(docs, _cleaned)


def _cleaned(docs: DataFrame) -> DataFrame:
    rows = with_row_key(docs)
    keyed = keyed_by_row(rows)
    removed = stage(removed_lines(keyed), "removed-lines")
    # Written out, as a filter on the verdict would otherwise move below the measures and repeat them.
    judged = stage(_with_verdict(text_measures(keyed), removed.drop("gone")), "judged-documents")
    passed = judged.filter("kept").select("doc_id").join(removed.select("doc_id", "gone"), "doc_id", "left")
    lines = F.filter(F.split("text", "\n"),
                     lambda x: ~F.array_contains("gone", F.xxhash64(_plain(x))))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    out = rows.join(passed.withColumnRenamed("doc_id", "row_key"), "row_key").withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
