"""Find documents that hold benchmark questions, also with other numbers, names or units in them.

Windows of words are hashed on both sides, in three readings.  As plain words
in lower case they find copies, however these are capitalised.  As templates
they find questions asked again with other values: a word with a digit becomes
a number slot, a capitalised word a name slot, a unit of measure a unit slot,
and every other word stays.  In the third reading, neighbouring slots that are
one value, such as "1,250" or "New York", are one slot, so such a value can
stand for "340" or "Paris".

A document's window goes to the join only if its hash is in a bitmap of the
benchmark's windows.  The bitmap has a fixed size, so it can be sent to every
task whatever the benchmark's size; a larger benchmark only lets more windows
pass it.  The joined windows are then checked: the values in the slots must map
one to one from question to document.

Defined cases: null texts and texts without words never match; an item shorter
than the window is looked for as a whole; a template window with fewer than
``MIN_LITERALS`` words outside slots only matches as plain words; extra columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.llm import words as w
from premia.llm.rows import change_rows, keyed_by_row, report_rows, with_row_key

WINDOW = 13
SHORTEST = 8
MIN_LITERALS = 5
BITMAP_BITS = 1 << 24
UNITS = ("mm cm m km in inch inches ft feet yd yards mile miles mg g kg oz lb lbs ml l litre litres liter liters "
         "gallon gallons s sec seconds min minutes hour hours day days week weeks month months year years "
         "percent dollars dollar euros euro pounds pound cents usd eur gbp mph kmh volts watts degrees").split()

_SLOTS = np.array([1, 2, 3], np.uint64)  # number, name, unit


def _unit_hashes() -> np.ndarray:
    return np.sort(w.words(pa.array([" ".join(UNITS)], pa.large_string()), w.ALNUM).hashes(w.LOWER))


@dataclass
class Reading:
    """The words of a run of texts as one reading sees them."""
    shape: np.ndarray    # what windows are hashed from: a slot's mark or the word's hash
    value: np.ndarray    # hash of the word, or of all words of a slot
    slot: np.ndarray     # whether it is a slot
    folded: np.ndarray   # whether it is several words
    first: np.ndarray    # index of its first word
    text_of: np.ndarray  # index of its text


def _one_value(found: w.Words, slot: np.ndarray) -> np.ndarray:
    """For every word, whether it goes on with the value of the slot before it."""
    same = np.zeros(slot.size, bool)
    gap = found.starts[1:] - found.ends[:-1]
    between = found.data[found.ends[:-1]] if slot.size > 1 else gap
    # One character apart ("1,250", "New York"), or after a short form with a full stop ("St. Louis").
    near = (gap == 1) & (between != 0x0A)
    near |= (gap == 2) & (between == 0x2E) & (slot[1:] == 2) & (found.ends[:-1] - found.starts[:-1] <= 2)
    same[1:] = near & (slot[1:] > 0) & (slot[1:] == slot[:-1]) & (found.text_of[1:] == found.text_of[:-1])
    return same


def readings(texts: pa.Array) -> list[Reading]:
    """The texts as plain words, as templates, and as templates with one slot for each value."""
    found = w.words(texts, w.ALNUM)
    value = w.words(pc.utf8_lower(texts), w.ALNUM).hashes()
    first = found.data[found.starts]
    digit = np.concatenate([[0], np.cumsum((found.data >= 0x30) & (found.data <= 0x39))])
    number = digit[found.ends] > digit[found.starts]
    after = found.data[np.minimum(found.starts + 1, found.data.size - 1)] if found.data.size else first
    # Capital letters of Latin-1 are two bytes, the first of them 0xC3.
    name = ((first >= 0x41) & (first <= 0x5A)) | ((first == 0xC3) & (after >= 0x80) & (after <= 0x9E))
    unit = np.isin(value, _unit_hashes())
    slot = np.select([number, name, unit], [1, 2, 3], 0)
    shape = np.where(slot > 0, _SLOTS[slot - 1], value)
    at, none = np.arange(slot.size), np.zeros(slot.size, bool)
    out = [Reading(value, value, none, none, at, found.text_of), Reading(shape, value, slot > 0, none, at, found.text_of)]
    begin = np.flatnonzero(~_one_value(found, slot))
    if begin.size < slot.size:
        length = np.diff(np.append(begin, slot.size))
        within = (at - np.repeat(begin, length)).astype(np.uint64)
        whole = np.add.reduceat(value * (np.uint64(2) * within + np.uint64(1)), begin)
        out.append(Reading(shape[begin], whole, slot[begin] > 0, length > 1, begin, found.text_of[begin]))
    return out


def _template_windows(sizes, bitmap: np.ndarray | None = None):
    """Task function: windows as (id, size, hash, at, slots); slots hold the values' hashes, none for plain words.

    Without a bitmap the texts are benchmark items: of those shorter than the window, only the whole is taken.
    """
    def windows(r: Reading, size: int, plain: bool, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and first places of the windows of a reading that can match."""
        hashes = w.windows(r.shape, size)
        if bitmap is not None:
            bit = hashes & np.uint64(BITMAP_BITS - 1)
            at = np.flatnonzero((bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1)
        else:
            at = np.arange(hashes.size)
        at = at[r.text_of[at] == r.text_of[at + size - 1]]
        if bitmap is None:
            at = at[n_words[r.text_of[at]] >= SHORTEST]
            if size < WINDOW:
                at = at[np.bincount(r.text_of, minlength=n_words.size)[r.text_of[at]] == size]
        if not plain:  # windows without slots, or without folded ones, are in the readings before
            slots = np.concatenate([[0], np.cumsum(r.slot)])
            folded = np.concatenate([[0], np.cumsum(r.folded if r.folded.any() else r.slot)])
            at = at[(size - slots[at + size] + slots[at] >= MIN_LITERALS) & (folded[at + size] > folded[at])]
        return hashes[at], at

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, ids in w.pieces(batch.column(1), batch.column(0)):
                ids = ids.to_numpy(zero_copy_only=False)
                read = readings(texts)
                n_words = np.bincount(read[0].text_of, minlength=len(texts))
                for k, r in enumerate(read):
                    for size in sizes:
                        hashes, at = windows(r, size, k == 0, n_words)
                        slots = [r.value[i:i + size][r.slot[i:i + size]].view(np.int64) for i in at]
                        text = r.text_of[at]
                        start = np.searchsorted(read[0].text_of, text)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[text]), pa.array(np.full(at.size, size, np.int32)),
                             pa.array(hashes.view(np.int64)), pa.array((r.first[at] - start).astype(np.int32)),
                             pa.array(slots, pa.list_(pa.int64()))], ["id", "size", "hash", "at", "slots"])
    return find


WINDOW_SCHEMA = "id bigint, size int, hash bigint, at int, slots array<bigint>"


def _bitmap(items: DataFrame) -> np.ndarray:
    """Bits of all window hashes, set task by task and combined in Spark; its size is fixed."""
    places = items.select(F.expr(f"hash & {BITMAP_BITS - 1}").alias("bit"))
    bytes_ = places.groupBy(F.expr("bit div 8").alias("at")).agg(F.bit_or(F.expr("shiftleft(1, cast(bit % 8 as int))")).alias("bits"))
    got = bytes_.toArrow()  # at most BITMAP_BITS / 8 rows
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    bitmap[got.column("at").to_numpy()] = got.column("bits").to_numpy()
    return bitmap


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Matching windows: ``doc_id, item_id, at, size, exact`` (exact: the same words)."""
    questions = benchmark.select(F.col("item_id").cast("bigint").alias("id"), "text").filter("id is not null")
    items = questions.mapInArrow(_template_windows(range(MIN_LITERALS, WINDOW + 1)), WINDOW_SCHEMA)
    items = items.toDF("item_id", "size", "hash", "item_at", "item_slots")
    sizes = [r[0] for r in items.select("size").distinct().collect()]
    found = docs.select("doc_id", "text").mapInArrow(_template_windows(sizes, _bitmap(items)), WINDOW_SCHEMA)
    pairs = F.array_distinct(F.arrays_zip("item_slots", "slots"))
    consistent = ((F.size(pairs) == F.size(F.array_distinct("slots")))
                  & (F.size(pairs) == F.size(F.array_distinct("item_slots"))))
    return (found.join(items, ["size", "hash"]).filter(consistent)
            .select(F.col("id").alias("doc_id"), "item_id", "at", "size",
                    (F.size("slots") == 0).alias("exact")))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document that holds benchmark text, with the items found and how many windows agree."""
    return report_rows(docs.select("doc_id", "text"), lambda rows: _contaminated(rows, benchmark))


def _contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    return (benchmark_matches(docs, benchmark).groupBy("doc_id", "item_id")
            .agg(F.count_distinct("at").alias("windows"), F.max("exact").alias("exact"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"),
                                   F.sum("windows").alias("n_windows"), F.max("exact").alias("exact")))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that hold benchmark text."""
    def clean(docs: DataFrame) -> DataFrame:
        rows = with_row_key(docs)
        found = _contaminated(keyed_by_row(rows), benchmark).select(F.col("doc_id").alias("row_key"))
        return rows.join(found, "row_key", "left_anti").select(*docs.columns)
    return change_rows(docs, clean)
