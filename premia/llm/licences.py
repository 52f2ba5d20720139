"""Licence scan by a positional index of rare words.

``licence_notices.txt`` holds the usual notices and titles of common licences.
Each is a template of words, filed in the index under the rarest word of its
key phrase (by inverse frequency over all templates, and by length).  Where a document
has such a word, the template's other words are compared at their places
around it.  A licence is found where every word of the key phrase agrees and
the agreeing rare words make up most of the template's weight, so a notice
survives small changes of wording.

All of this happens within the document's own row, in built-in column
functions: nothing is shuffled, and rows with the same ``doc_id`` or none
don't mix.  Defined cases: a null text has no words; extra columns are ignored.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that are counted wherever they stand: label, words.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
RARE_WORDS = 6      # rare words of a notice that are compared besides its key phrase
MIN_SCORE = 0.7
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
INDEX_SCHEMA = ("map<string, array<struct<label:string, phrase:boolean, first:int, "
                "keys:array<struct<place:int, word:string>>, rare:array<struct<place:int, word:string, weight:double>>, "
                "key_weight:double>>>")


def notices() -> list[tuple[str, list[str], list[int]]]:
    """``(label, words, places of the key words)`` of every notice."""
    out = []
    for line in resources.files("premia.llm").joinpath("licence_notices.txt").read_text("utf-8").splitlines():
        if line and not line.startswith("#"):
            label, wording = line.split(" | ")
            words, keys = [], []
            for i, part in enumerate(re.split(r"[\[\]]", wording.lower())):  # every second part is in brackets
                found = [w for w in re.split(NOT_WORD, part) if w]
                keys += range(len(words), len(words) + len(found)) if i % 2 else []
                words += found
            out.append((label, words, keys))
    return out


def index() -> dict[str, list[dict]]:
    """Templates by their rarest key word; places count from that word, and a template's weights sum to 1."""
    phrases = [(label, text.split(), list(range(len(text.split())))) for label, text in PHRASES]
    templates = [(True, *p) for p in phrases] + [(False, *n) for n in notices()]
    seen = Counter(w for _, _, words, _ in templates for w in set(words))
    out: dict[str, list[dict]] = {}
    for phrase, label, words, keys in templates:
        idf = [math.log(1 + len(templates) / seen[w]) for w in words]
        anchor = max(keys, key=lambda i: (idf[i] * len(words[i]), -i))  # short words are common in any text
        rare = sorted(set(range(len(words))) - set(keys), key=lambda i: (-idf[i], i))[:RARE_WORDS]
        total = sum(idf[i] for i in [*keys, *rare])
        out.setdefault(words[anchor], []).append({
            "label": label, "phrase": phrase, "first": keys[0] - anchor,
            "keys": [{"place": i - anchor, "word": words[i]} for i in keys],
            "rare": [{"place": i - anchor, "word": words[i], "weight": idf[i] / total} for i in rare],
            "key_weight": sum(idf[i] for i in keys) / total})
    return out


def _found(words: Column, text: Column) -> Column:
    """Every place of a phrase or notice: an array of ``label, phrase, at, score``."""
    templates = index()
    posted = F.from_json(F.lit(json.dumps(templates)), INDEX_SCHEMA)

    def compare(hit: Column) -> Column:
        agrees = lambda part: F.get(words, hit.at + part.place).eqNullSafe(part.word)
        whole = F.filter(F.element_at(posted, hit.word), lambda t: F.forall(t["keys"], agrees))
        score = lambda t: F.aggregate(t.rare, t.key_weight, lambda s, part: s + F.when(agrees(part), part.weight).otherwise(0.0))
        return F.transform(whole, lambda t: F.struct(t.label.alias("label"), t.phrase.alias("phrase"),
                                                     (hit.at + t.first).cast("bigint").alias("at"),
                                                     F.least(score(t), F.lit(1.0)).alias("score")))

    placed = F.transform(words, lambda word, at: F.struct(at.alias("at"), word.alias("word")))
    hits = F.filter(placed, lambda hit: hit.word.isin(sorted(templates)))
    found = F.filter(F.flatten(F.transform(hits, compare)), lambda f: f.phrase | (f.score >= MIN_SCORE))
    # Most texts have no word of the index, which a pattern tells without looking at each word.
    return F.when(text.rlike(f"(?i)(?<![0-9a-z])(?:{'|'.join(sorted(templates))})(?![0-9a-z])"), found)


def _scanned(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and what was ``found`` per document."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), NOT_WORD), "")
    rows = docs.select("doc_id", "text", words.alias("words"))
    return rows.select("doc_id", F.size("words").cast("bigint").alias("n_words"), _found(F.col("words"), F.col("text")).alias("found"))


def found_licences(docs: DataFrame) -> DataFrame:
    """Every place of a phrase or notice: ``doc_id, label, phrase, at, score`` (``at``: word of its key phrase)."""
    return _scanned(docs).select("doc_id", F.inline("found"))


def licence_report(docs: DataFrame) -> DataFrame:
    """One row per document: its words, the places of the fixed phrases, and the labels of all licences found."""
    nothing = F.from_json(F.lit("[]"), "array<struct<label:string, phrase:boolean, at:bigint, score:double>>")
    rows = _scanned(docs).withColumn("found", F.coalesce("found", nothing))
    rows = rows.withColumn("base", F.filter("found", lambda f: f.phrase))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.col(places).label)), ",")
    return rows.select("doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"),
                       F.array_min("base.at").alias("first_word"), F.array_max("base.at").alias("last_word"),
                       labels("base").alias("base_labels"), labels("found").alias("labels"),
                       F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("score"))
