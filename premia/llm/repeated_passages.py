"""Remove passages that repeat across documents, by rolling hashes of fixed-length word windows.

Every window of ``WINDOW`` consecutive words gets a Rabin-Karp hash.  A window
repeats an earlier one when its hash also starts in a document with a smaller
``doc_id``; the words under repeated windows, merged into the longest runs,
are removed.

Sending every window through a shuffle would cost several times the input.
Each window therefore names an anchor, the smallest hash among the shorter
runs of words in it.  Equal windows have equal anchors, and neighbouring
windows mostly share one, so counting anchors costs a fraction of counting
windows, and only windows whose anchor stands in several documents can repeat.
Those are counted exactly.

Defined cases: a null text has no words; documents shorter than a window stay
whole; windows are judged on the input, so what is removed elsewhere does not
matter; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.llm import words as w
from premia.llm.rows import ids_differ, numbered
from premia.session import stage

WINDOW = 50
ANCHOR = 20  # words in the runs that anchors are chosen from


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """The anchor of every window, over all texts in one run."""
    return w.sliding_min(w.windows(hashes, ANCHOR), WINDOW - ANCHOR + 1) if hashes.size >= WINDOW else hashes[:0]


def _document_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct anchors of each document."""
    for batch in batches:
        for texts, ids in w.pieces(batch.column(1), batch.column(0)):
            found = w.words(texts)
            anchor = _anchors(found.hashes())
            inside = w.inside_text(found, WINDOW)
            anchor, text = anchor[inside], found.text_of[:inside.size][inside]
            new = np.ones(anchor.size, bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            anchor, text = anchor[new], text[new]
            order = np.lexsort((anchor, text))
            anchor, text = anchor[order], text[order]
            new = np.ones(anchor.size, bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids.to_numpy(zero_copy_only=False)[text[new]]), pa.array(anchor[new].view(np.int64))],
                ["doc_id", "anchor"])


def _windows_at(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows ``(doc_id, at, window)`` under the anchors that the column ``anchors`` lists for a document."""
    for batch in batches:
        for texts, ids, shared in w.pieces(batch.column(1), batch.column(0), batch.column(2)):
            found = w.words(texts)
            hashes = found.hashes()
            anchor, window = _anchors(hashes), w.windows(hashes, WINDOW)
            ids, places = ids.to_numpy(zero_copy_only=False), []
            for i, keys in enumerate(shared):
                a, b = found.bounds[i], found.bounds[i + 1] - WINDOW + 1
                if b > a:
                    keys = keys.values.to_numpy().view(np.uint64)
                    places.append(a + np.flatnonzero(np.isin(anchor[a:b], keys)))
            at = np.concatenate(places) if places else np.zeros(0, np.int64)
            text = found.text_of[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[text]), pa.array((at - found.bounds[text]).astype(np.int32)),
                 pa.array(window[at].view(np.int64))], ["doc_id", "at", "window"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Per document with repeated words: ``doc_id`` and the starts ``at`` of its repeated windows.

    An earlier document is one with a smaller ``doc_id``, or one before ``since`` where ``docs`` has that column.
    """
    since = docs.select("doc_id", "since") if "since" in docs.columns else None
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    anchors = stage(docs.mapInArrow(_document_anchors, "doc_id bigint, anchor bigint"), "window-anchors")
    several = (anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
               .filter("low < high").select("anchor"))
    keys = anchors.join(several, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    windows = stage(docs.join(keys, "doc_id").select("doc_id", "text", "anchors")
                    .mapInArrow(_windows_at, "doc_id bigint, at int, window bigint"), "shared-windows")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    later = windows.join(first, "window").filter("doc_id > low")
    if since is not None:
        later = later.join(since, "doc_id").filter("since > low")
    return (later
            .groupBy("doc_id").agg(F.collect_list("at").alias("at")))


def covered(n_words: int, starts: np.ndarray) -> np.ndarray:
    """Which of ``n_words`` words lie under a window that begins at one of ``starts``."""
    edge = np.zeros(n_words + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + WINDOW, n_words), -1)
    return np.cumsum(edge[:-1]) > 0


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, ids, starts in w.pieces(batch.column(1), batch.column(0), batch.column(2)):
            kept, total, removed = [], [], []
            for text, at in zip(texts.cast(pa.large_binary()).to_pylist(), starts):
                found = text.split()  # bytes are split at ASCII white space only
                total.append(len(found))
                if at.is_valid:
                    gone = covered(len(found), at.values.to_numpy())
                    found = [x for x, g in zip(found, gone) if not g]
                removed.append(total[-1] - len(found))
                kept.append(b" ".join(found))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_words, n_removed`` and ``kept_text``, the words left joined by one space.

    Rows that share a ``doc_id`` or have none are documents of their own.  Those with one id
    don't count as earlier than each other; those without an id come last.
    """
    docs = docs.select("doc_id", "text")
    if ids_differ(docs):
        return _without_repeats(docs)
    rows = numbered(docs)
    firsts = rows.groupBy("doc_id").agg(F.min("row_key").alias("since")).withColumnRenamed("doc_id", "given_id")
    rows = rows.withColumnRenamed("doc_id", "given_id")
    same = rows["given_id"].eqNullSafe(firsts["given_id"])
    keyed = rows.join(firsts, same).select(F.col("row_key").alias("doc_id"), "text", "since")
    found = _without_repeats(keyed).withColumnRenamed("doc_id", "row_key")
    return (found.join(rows.select("row_key", "given_id"), "row_key")
            .select(F.col("given_id").alias("doc_id"), "n_words", "n_removed", "kept_text"))


def _without_repeats(docs: DataFrame) -> DataFrame:
    runs = repeated_runs(docs)
    joined = docs.select(F.col("doc_id").cast("bigint"), "text").join(runs, "doc_id", "left")
    return joined.select("doc_id", "text", "at").mapInArrow(
        _cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def passage_report(docs: DataFrame) -> DataFrame:
    """How many words of each document repeat earlier ones, and a digest of what is left."""
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed",
                                                 F.sha2("kept_text", 256).alias("kept_sha256"))
