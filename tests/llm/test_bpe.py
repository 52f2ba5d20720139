import os
import random

import pytest

from premia.llm import bpe

from .conftest import ODD_TEXTS, sha


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.ByteBpe(ranks)


@pytest.fixture(scope="module")
def known(codec):
    import tiktoken
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=codec.ranks, special_tokens={})


def test_ids_equal_the_public_library_and_decode_to_the_text(codec, known):
    rng = random.Random(3)
    alphabet = ["the", "ing", " ", "  ", "\n", "'re", "'", "l", "é", "ñ", "漢", "👩", "12", "\x1c", "\x85", " ", ".", "ABC", "<|endoftext|>"]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(alphabet, k=60)) for _ in range(300)]
    for text in texts:
        ids = codec.encode(text)
        assert ids == known.encode_ordinary(text)
        assert bytes(codec.decode(ids) if ids else b"") == text.encode()


def test_appends_and_edits_equal_a_fresh_encoding(codec, known):
    rng = random.Random(4)
    bits = ["'", "r", "e", "'re", " ", "  ", "\n", "word", " more", "42", "é", "l"]
    state = bpe.EncodedText(codec)
    for step in range(600):
        a = rng.randint(0, len(state.text))
        b = min(len(state.text), a + rng.choice([0, 0, 1, 5]))
        new = "".join(rng.choices(bits, k=rng.randint(0, 3)))
        state.append(new) if step % 3 else state.replace(a, b, new)
        assert state.ids == known.encode_ordinary(state.text)
    long = bpe.EncodedText(codec, "some words " * 2000)
    assert long.replace(9000, 9003, "xyz") < 10 and long.append(" end") < 10
    assert long.ids == known.encode_ordinary(long.text)


def test_documents_round_trip(docs, ranks, known):
    rows = {r.doc_id: r for r in bpe.round_trip_digests(docs(ODD_TEXTS), ranks).collect()}
    assert len(rows) == len(ODD_TEXTS)
    for i, text in enumerate(t or "" for t in ODD_TEXTS):
        ids = known.encode_ordinary(text)
        assert rows[i][1:] == (len(ids), sha(" ".join(map(str, ids))), sha(text))
    assert bpe.round_trip_digests(docs([]), ranks).count() == 0
