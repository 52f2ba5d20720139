import random
from fractions import Fraction

import numpy as np

from premia.llm import periodic_runs as pr

from .conftest import ODD_TEXTS, sha


def brute_runs(words):
    """``(start, end, period)`` of all runs, by comparing every word with the one a period later."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period), period)  # multiples of the smallest period come later
            i = max(j, i + 1)
    return sorted((s, e, p) for (s, e), p in found.items())


def looping_words(rng):
    letters, words = rng.choice([1, 2, 3, 5, 50]), []
    for _ in range(rng.randint(0, 6)):
        words += [rng.randrange(letters) for _ in range(rng.randint(1, 9))] * rng.choice([1, 1, 2, 3, 4, 5, 9])
        words = words[:len(words) - rng.randint(0, 2)]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(600):
        texts = [looping_words(rng) for _ in range(rng.randint(1, 4))]
        texts += [t + t for t in texts[:2]]
        bounds = np.cumsum([0] + [len(t) for t in texts])
        got = pr.find_runs(np.array(sum(texts, []), np.uint64), bounds)
        want = [(s + b, e + b, p) for t, b in zip(texts, bounds.tolist()) for s, e, p in brute_runs(t)]
        assert list(zip(*(x.tolist() for x in got))) == want


def test_thue_morse_words_are_no_run():
    """Words on which hashes modulo a power of two agree by mistake."""
    words = np.array([bin(i).count("1") % 2 for i in range(1 << 13)], np.uint64)
    assert pr.find_runs(words, np.array([0, words.size]))[0].size == 0


def report(text):
    words = [x.decode() for x in (text or "").encode().split()]
    runs = sorted((s, p, e - s) for s, e, p in brute_runs(words))
    gone = {i for s, p, n in runs for i in range(s + p, s + n)}
    top = max(runs, key=lambda r: (Fraction(r[2], r[1]), -r[0], -r[1])) if runs else None
    best = (top[0], top[2], top[1], 1000 * top[2] // top[1]) if top else (None,) * 4
    return (len(runs), *best, sha("".join(f"{s},{n},{p}\n" for s, p, n in runs)),
            sha(" ".join(x for i, x in enumerate(words) if i not in gone)))


def test_report_equals_plain_reading(docs):
    rng = random.Random(2)
    texts = ["  ".join(f"w{x}" for x in looping_words(rng)) for _ in range(60)] + ODD_TEXTS
    rows = [*enumerate(texts), (3, texts[3]), (None, "a b " * 7), (None, "one")]
    frame = docs(rows).selectExpr("*", "1 as n_words", "2 as runs", "3 as top")
    got = sorted((tuple(r) for r in pr.run_report(frame).collect()), key=repr)
    assert got == sorted(((i, *report(t)) for i, t in rows), key=repr)
    assert pr.run_report(docs([])).count() == 0
