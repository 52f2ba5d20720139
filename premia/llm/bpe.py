"""Byte-level BPE encoding and decoding of whole texts, by dynamic programming over prefixes.

For every prefix of a piece of text there is exactly one token that a correct
encoding of that prefix can end in.  :func:`extend` stores that token for each
prefix; reading the stored tokens backwards gives the encoding.  A token may
follow the stored one when the two, joined and merged afresh, come out as the
same two tokens.  Because the table speaks of prefixes, text can be appended
without starting again, and an edit re-encodes only the pieces near it
(:class:`EncodedText`).

Null texts count as empty: no tokens, and empty bytes when decoded.  Each
match of the split pattern is encoded separately, without special tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of the rank files; \s means Unicode white space there.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
RANK_FILE = "byte_bpe_50k.tiktoken"
REMEMBERED_PIECES = 200_000
HEADS = (9, 7, 5)  # lengths at which the table of a piece can be taken up by the next one


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content; by default the 50k vocabulary in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


class ByteBpe:
    """A vocabulary of byte tokens whose ids are also their merge order."""

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.longest = max(map(len, self.ranks))
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.tokens = tokens
        self._lengths = np.fromiter(map(len, tokens), np.int64, size)
        self._offsets = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._split = regex.compile(SPLIT)
        self._follows: dict[int, bool] = {}
        # Tokens that encode their own bytes; a piece that is one of them needs no table.
        self._alone = {t for t in self.ranks.values() if self.merge(tokens[t]) == [t]}
        self._heads: dict[bytes, list[int]] = {}
        self._recent: dict[str, tuple[int, ...]] = {}
        self._older: dict[str, tuple[int, ...]] = {}

    def merge(self, data: bytes) -> list[int]:
        """Encode a short byte string by merging its lowest-ranked pair until none is left."""
        ranks, none = self.ranks, len(self.tokens)
        parts = [data[i:i + 1] for i in range(len(data))]
        pair = [ranks.get(data[i:i + 2], none) for i in range(len(data) - 1)]
        while pair and (lowest := min(pair)) < none:
            i = pair.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pair[i]
            if i:
                pair[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
            if i < len(pair):
                pair[i] = ranks.get(parts[i] + parts[i + 1], none)
        return [ranks[p] for p in parts]

    def follows(self, before: int, token: int) -> bool:
        """Whether ``token`` can stand after ``before`` (-1: at the start) in a correct encoding."""
        if len(self._follows) > 4 * REMEMBERED_PIECES:
            self._follows.clear()
        pair = [token] if before < 0 else [before, token]
        holds = self.merge(b"".join(self.tokens[t] for t in pair)) == pair
        self._follows[before * len(self.tokens) + token] = holds
        return holds

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Complete ``last``, where ``last[i]`` is the one valid last token of ``data[:i]``; ``last[0]`` is -1."""
        get, known, longest, size = self.ranks.get, self._follows.get, self.longest, len(self.tokens)
        for end in range(len(last), len(data) + 1):
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                token = get(data[start:end])
                if token is not None:
                    holds = known(last[start] * size + token)
                    if holds or holds is None and self.follows(last[start], token):
                        last.append(token)
                        break
        return last

    def _table(self, data: bytes) -> list[int]:
        """The table of ``data``, continued from that of an earlier piece with the same beginning."""
        last = [-1]
        for cut in HEADS:
            if len(data) > cut and (known := self._heads.get(data[:cut])):
                last = known[:cut + 1]
                break
        have = len(last)
        self.extend(data, last)
        if len(self._heads) > REMEMBERED_PIECES:
            self._heads.clear()
        for cut in HEADS:
            if have <= cut < len(last):
                self._heads[data[:cut]] = last[:cut + 1]
        return last

    def read_back(self, last: list[int]) -> tuple[int, ...]:
        """The encoding that a table of last tokens describes."""
        ids, end = [], len(last) - 1
        while end:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return tuple(reversed(ids))

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Ids of one match of the split pattern.  Frequent pieces are remembered, in bounded memory."""
        ids = self._recent.get(piece)
        if ids is None:
            ids = self._older.get(piece)
            if ids is None:
                data = piece.encode()
                whole = self.ranks.get(data)
                ids = (whole,) if whole in self._alone else self.read_back(self._table(data))
            if len(self._recent) >= REMEMBERED_PIECES:
                self._older, self._recent = self._recent, {}
            if len(piece) < 200:
                self._recent[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        recent, encode_piece = self._recent, self.encode_piece
        for piece in self._split.findall(text):
            ids += recent.get(piece) or encode_piece(piece)
        return ids

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens in a row."""
        length = self._lengths[ids]
        first = np.cumsum(length) - length
        return self._bytes[np.arange(int(length.sum())) + np.repeat(self._offsets[ids] - first, length)]

    def pieces(self, text: str, start: int = 0) -> Iterator[tuple[int, int]]:
        return (m.span() for m in self._split.finditer(text, start))


@lru_cache(maxsize=2)
def codec(rank_lines: bytes) -> ByteBpe:
    """The codec of a vocabulary, built once per process, so later tasks find its pieces remembered."""
    return ByteBpe(rank_lines)


class EncodedText:
    """A text kept together with its encoding, which appends and edits update near the change only."""

    def __init__(self, bpe: ByteBpe, text: str = ""):
        self.bpe, self.text = bpe, text
        self.spans = list(bpe.pieces(text))
        self._ids = [bpe.encode_piece(text[a:b]) for a, b in self.spans]

    @property
    def ids(self) -> list[int]:
        return [i for piece in self._ids for i in piece]

    def append(self, more: str) -> int:
        return self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> int:
        """Replace ``text[start:end]``; returns how many pieces were encoded again.

        A piece depends on at most the two characters after it, so two whole
        pieces before the change are split again.  As soon as a new piece
        begins where an old one behind the change began, the rest is as before.
        """
        text = self.text[:start] + new + self.text[end:]
        moved = len(text) - len(self.text)
        first = max(0, sum(b < start for _, b in self.spans) - 2)
        old = {a + moved: k for k, (a, _) in enumerate(self.spans) if a >= end}
        spans, rest = [], len(self.spans)
        for a, b in self.bpe.pieces(text, self.spans[first][0] if self.spans else 0):
            if a in old:
                rest = old[a]
                break
            spans.append((a, b))
        self._ids = (self._ids[:first] + [self.bpe.encode_piece(text[a:b]) for a, b in spans] + self._ids[rest:])
        self.spans = self.spans[:first] + spans + [(a + moved, b + moved) for a, b in self.spans[rest:]]
        self.text = text
        return len(spans)


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    flat = np.concatenate(rows) if rows else np.zeros(0)
    return pa.ListArray.from_arrays(offsets, pa.array(flat.astype(np.int32), kind))


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every whole text: columns ``id_col`` and ``ids`` (array of int)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [np.array(bpe.encode(t or ""), np.int32) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), _lists(rows, pa.int32())], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded`` (binary), the bytes that the column ``ids`` stands for; other columns stay."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = part.column(part.schema.get_field_index("ids"))
                texts = [bpe.decode(r.values.to_numpy()).tobytes() if r.is_valid else b"" for r in rows]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(decode, f"{fields}, decoded binary")


def round_trip_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode every text; per document the token count and digests of ids and decoded bytes."""
    tokens = decode_documents(encode_documents(docs, ranks), ranks)
    return tokens.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
