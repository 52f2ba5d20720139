import hashlib
import random

import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Build a documents table from texts or (doc_id, text) pairs; columns as a documents table has them."""
    def make(rows, source="web"):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else source, None if r[1] is None else len(r[1])) for r in rows]
        return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    return make


@pytest.fixture
def prose():
    """Seeded invented prose: ``prose(n, seed)`` gives n distinct-looking words."""
    def make(n, seed=0):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(n))
    return make


def sha(text) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


ODD_TEXTS = [None, "", " \t\n", "a", "same words here", "same words here", "\x1c\x85\xa0 odd spaces\x0b", "é" * 40,
             "x" * 30000, "word " * 3000, "emoji 👩‍👩‍👧 and ñandú\r\n\r\nline", "'s 're ' l l'll  \n  end  "]
