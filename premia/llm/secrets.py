"""Secret scan: fixed patterns, and credential formats learned from labelled values.

Values that follow a word such as ``password`` or ``token`` label themselves
as credentials.  From a bounded set of them a prefix tree over character
classes is built, and its states are merged wherever the counts of their
continuations are statistically compatible, which leaves a small probabilistic
automaton of the credentials' formats.  Every long run of credential
characters in every text is then scored: how much likelier is it under the
automaton than as ordinary text?  Runs above a threshold are reported as kind
``format``, so a key is found where no telling word stands before it.

Ordinary text has two descriptions, and the likelier one counts.  One is how
often each character class stands in all runs outside the fixed patterns.  The
other is which class follows which in runs whose words and numbers are apart,
such as book numbers, dates and paths, where a digit mostly follows a digit.

The spans of the fixed patterns are always kept; a learned span is only added
where it touches none of them.  Defined cases: null texts count as empty; with
no labelled values nothing is learned; extra columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.session import stage

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX_16 = re.compile(r"[0-9a-f]{16,}")
LONG_RUN = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
MIXED = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]")

LABELLED_VALUES = 2000     # distinct labelled values that the automaton is built from
MERGE_CONFIDENCE = 0.05
MIN_GAIN = 0.5             # natural-log likelihood gained per character over ordinary text

# Classes of characters: digits, letters a-f and g-z, A-F and G-Z, and the others one by one.
_CLASS = np.full(128, 10, np.uint8)
for _i, _set in enumerate(("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ",
                           "+", "/", "_", "=", "-")):
    _CLASS[[ord(c) for c in _set]] = _i
CLASS_SIZES = np.array([10, 6, 20, 6, 20, 1, 1, 1, 1, 1, 1], float)
END = len(CLASS_SIZES)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` of the fixed patterns, in code points."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), m.end(), "hex") for m in HEX_16.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def classes(value: str) -> np.ndarray:
    return _CLASS[np.frombuffer(value.encode("ascii", "replace"), np.uint8)]


class FormatAutomaton:
    """A probabilistic automaton over character classes, learned by merging prefix-tree states."""

    def __init__(self, values: list[str], ordinary: np.ndarray, following: np.ndarray):
        self.ordinary = np.log(ordinary)    # log probability of each class, and of the end, in ordinary runs
        self.following = np.log(following)  # the same after each class, and (last row) at the start
        self._learn([classes(v).tolist() for v in values])

    def _learn(self, values: list[list[int]]) -> None:
        arrive, leave, step = Counter(), defaultdict(Counter), defaultdict(dict)
        new = 1
        for value in values:
            state = 0
            arrive[0] += 1
            for c in value:
                leave[state][c] += 1
                if c not in step[state]:
                    step[state][c], new = new, new + 1
                state = step[state][c]
                arrive[state] += 1
            leave[state][END] += 1

        def differ(a: int, b: int) -> bool:
            bound = math.sqrt(0.5 * math.log(2 / MERGE_CONFIDENCE)) * (arrive[a] ** -0.5 + arrive[b] ** -0.5)
            return any(abs(leave[a][c] / arrive[a] - leave[b][c] / arrive[b]) > bound for c in {*leave[a], *leave[b]})

        def compatible(a: int, b: int) -> bool:
            todo = [(a, b)]
            while todo:
                a, b = todo.pop()
                if differ(a, b):
                    return False
                todo += [(step[a][c], step[b][c]) for c in step[b] if c in step[a]]
            return True

        def fold(a: int, b: int) -> None:
            todo = [(a, b)]
            while todo:
                a, b = todo.pop()
                arrive[a] += arrive[b]
                leave[a].update(leave[b])
                for c, after in step[b].items():
                    if c in step[a]:
                        todo.append((step[a][c], after))
                    else:
                        step[a][c] = after

        kept, fringe = [0], [(0, c) for c in sorted(step[0])]
        while fringe:  # the fringe hangs below kept states, nearest and commonest first
            fringe.sort(key=lambda e: (-arrive[step[e[0]][e[1]]], e))
            parent, c = fringe.pop(0)
            state = step[parent][c]
            if state in kept:
                continue
            same = next((k for k in kept if compatible(k, state)), None)
            if same is None:
                kept.append(state)
            else:
                step[parent][c] = same
                fold(same, state)
            fringe = [(k, c) for k in kept for c in step[k] if step[k][c] not in kept]

        index = {s: i for i, s in enumerate(kept)}
        self.next = np.zeros((len(kept), END + 1), np.int32)
        self.likelihood = np.zeros((len(kept), END + 1))
        for s, i in index.items():
            total = arrive[s] + 0.01 * (END + 1)
            for c in range(END + 1):
                self.likelihood[i, c] = math.log((leave[s][c] + 0.01) / total)
                self.next[i, c] = index.get(step[s].get(c, 0), 0)

    def score(self, runs: list[str]) -> np.ndarray:
        """Log-likelihood gained per character over ordinary text, for all runs in step."""
        length = np.array([len(r) for r in runs])
        order = np.argsort(-length, kind="stable")
        flat = np.concatenate([classes(r) for r in runs])
        first = (np.cumsum(length) - length)[order]
        state, gain, sorted_length = np.zeros(len(runs), np.int32), np.zeros(len(runs)), length[order]
        for i in range(int(sorted_length[0])):
            n = int(np.searchsorted(-sorted_length, -i, "left"))  # runs longer than i
            c = flat[first[:n] + i]
            gain[:n] += self.likelihood[state[:n], c]
            state[:n] = self.next[state[:n], c]
        out = np.empty(len(runs))
        out[order] = gain + self.likelihood[state, END]
        start, last = np.cumsum(length) - length, np.cumsum(length) - 1
        before = np.append(END, flat[:-1])
        before[start] = END
        single = np.add.reduceat(self.ordinary[flat], start) + self.ordinary[END]
        paired = np.add.reduceat(self.following[before, flat], start) + self.following[flat[last], END]
        return (out - np.maximum(single, paired)) / (length + 1)


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled values, and how often classes stand in ordinary long runs, and after which class."""
    for batch in batches:
        values, seen = set(), np.zeros((END + 2, END + 1), np.int64)
        for text in batch.column(0).to_pylist():
            if not text:
                continue
            values.update(m[2] for m in ASSIGN.finditer(text) if len(m[2]) >= 12)
            runs = [m[0] for m in _apart(LONG_RUN.finditer(text), base_spans(text))]
            seen[0, :END] += np.bincount(classes("".join(runs)), minlength=END)
            seen[0, END] += len(runs)
            apart = [r for r in runs if not MIXED.search(r)]
            if apart:
                flat = classes("\n".join(["", *apart, ""])).astype(np.int64)
                flat[flat == END - 1] = END  # the line ends; runs hold no other character of that class
                seen[1:] += np.bincount(flat[:-1] * (END + 1) + flat[1:], minlength=(END + 1) ** 2).reshape(END + 1, END + 1)
        yield pa.RecordBatch.from_arrays([pa.array([*values, None]), pa.array([None] * len(values) + [seen.reshape(-1).tolist()],
                                                                             pa.list_(pa.int64()))], ["value", "seen"])


def learn_formats(docs: DataFrame, labelled_values: int = LABELLED_VALUES) -> FormatAutomaton | None:
    """Build the automaton from the labelled values with the smallest hashes, ``labelled_values`` at most."""
    found = docs.select("text").mapInArrow(_labelled, "value string, seen array<bigint>")
    found = stage(found, "labelled-values")
    values = [r[0] for r in found.filter("value is not null").select("value").distinct()
              .orderBy(F.xxhash64("value"), "value").limit(labelled_values).collect()]
    if not values:
        return None
    sums = found.filter("seen is not null").select([F.sum(F.col("seen")[i]) for i in range((END + 2) * (END + 1))]).first()
    seen = np.array(sums, float).reshape(END + 2, END + 1) + np.append(CLASS_SIZES, 1)  # every character is possible
    seen /= seen.sum(axis=1, keepdims=True)
    return FormatAutomaton(values, seen[0], seen[1:])


def _apart(runs: Iterator[re.Match], spans: list[tuple[int, int, str]]) -> Iterator[re.Match]:
    """The runs that touch none of the spans; both are sorted by start."""
    at, end = 0, 0  # spans before ``at`` begin before the run's end, and ``end`` is where the last of them ends
    for run in runs:
        while at < len(spans) and spans[at][0] < run.end():
            end = max(end, spans[at][1])
            at += 1
        if end <= run.start():
            yield run


def _scan(automaton: FormatAutomaton | None, min_gain: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, runs = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                spans = base_spans(text or "")
                found.append(spans)
                if automaton is not None:
                    runs += [(row, m.start(), m.end(), m[0]) for m in _apart(LONG_RUN.finditer(text or ""), spans)]
            if runs:
                for (row, a, b, _), gain in zip(runs, automaton.score([r[3] for r in runs])):
                    if gain >= min_gain:
                        found[row].append((a, b, "format"))
            spans = [[{"kind": k, "start": a, "end": b} for a, b, k in
                      sorted(s, key=lambda s: (s[0], KINDS.index(s[2])))] for s in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS)], ["doc_id", "spans"])
    return scan


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame, automaton: FormatAutomaton | None = None, min_gain: float = MIN_GAIN) -> DataFrame:
    """Per document the spans ``(kind, start, end)`` of its secrets, by start (code points, end exclusive)."""
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _scan(automaton, min_gain), "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint>>")


def _text_of(spans) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Secrets of every document, with the fixed patterns' counts and digest and all spans as text."""
    spans = find_secrets(docs, learn_formats(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("spans", lambda s: s["kind"] != "format")
    return spans.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(_text_of(base), 256).alias("base_sha256"), _text_of(F.col("spans")).alias("spans"),
                        count("format").alias("n_format"))


def redact_secrets(docs: DataFrame, mark: str = "<SECRET>") -> DataFrame:
    """The documents with every secret replaced by ``mark``; columns as in ``docs``."""
    automaton = learn_formats(docs)
    scan = _scan(automaton, MIN_GAIN)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            ids = pa.array(range(batch.num_rows))
            (found,) = scan([pa.RecordBatch.from_arrays([ids, batch.column(at)], ["doc_id", "text"])])
            texts = []
            for text, spans in zip(batch.column(at).to_pylist(), found.column(1).to_pylist()):
                end, parts = 0, []
                for s in spans:
                    if s["start"] >= end:
                        parts += [text[end:s["start"]], mark]
                    end = max(end, s["end"])
                texts.append("".join(parts) + text[end:] if spans else text)
            columns = list(batch.columns)
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    out = docs.mapInArrow(redact, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out
