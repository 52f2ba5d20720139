import random

import numpy as np

from premia.llm import near_duplicates as nd
from premia.llm.components import connected

from .conftest import ODD_TEXTS


def brute_classes(texts, similarity=0.8):
    """All pairs compared, then linked ids joined into classes."""
    def shingles(t):
        words = (t or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both >= similarity * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [root(i) for i in range(len(texts))]


def test_groups_equal_all_pairs_comparison(docs, prose):
    rng = random.Random(5)
    texts = ["", None, "one two", "One two", "tiny"]
    for g in range(6):
        base = prose(120, g).split()
        for copy in range([2, 3, 40, 1, 8, 15][g]):
            words = base[:]
            for _ in range(rng.choice([0, 1, 2, 3, 5, 9])):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
            texts.append(" ".join(words))
    texts += texts[5:9]
    got = {r.doc_id: r.class_id for r in nd.near_duplicate_groups(docs(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_classes(texts)
    kept = nd.one_per_group(docs(texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values())) and len(kept.columns) == 5


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(6)
    values = rng.integers(1, 2 ** 62, 300).astype(np.uint64)
    x, y = rng.integers(1, 5, 200).astype(float), rng.integers(1, 5, 200).astype(float)
    a, b = dict(zip(values[:200], x)), dict(zip(values[100:], y))
    exact = sum(1 / sum(max(a.get(k, 0) / a[i], b.get(k, 0) / b[i]) for k in {*a, *b}) for i in {*a} & {*b})
    sig = [nd.prob_minhash(np.array(list(m)), np.array(list(m.values())), 4096) for m in (a, b)]
    assert abs((sig[0] == sig[1]).mean() - exact) < 0.03


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(0, 30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (50, 49), (49, 50)]
    rows = {r.id: r.component for r in connected(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert rows == {**{i: 0 for i in range(31)}, **{k: 100 for k in range(100, 140)}, 49: 49, 50: 49}


def test_odd_texts_and_empty_table(docs):
    rows = {r.doc_id: r.class_id for r in nd.near_duplicate_groups(docs(ODD_TEXTS)).collect()}
    assert len(rows) == len(ODD_TEXTS) and rows[5] == 4 and rows[0] == rows[1] == 0
    assert nd.near_duplicate_groups(docs([])).count() == 0


def test_pairs_far_from_the_centre_of_a_large_bucket_are_found(docs, prose):
    """Pages of one template, all a little too different to be similar but for a few pairs."""
    template = prose(400, 1)
    own = [prose(50, 1000 + i).split() for i in range(200)]
    for i in range(0, 40, 2):
        own[199 - i][:8] = own[i][:8]
    texts = [template + " " + " ".join(words) for words in own]
    want = brute_classes(texts)
    got = {r.doc_id: r.class_id for r in nd.near_duplicate_groups(docs(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == want and len(set(want)) < 200
    frame = docs(texts).withColumnRenamed("doc_id", "id")
    links = {r.id: r.component for r in nd.similar_groups(frame, complete=True).collect()}
    assert [links.get(i, i) for i in range(len(texts))] == want


def test_equal_sets_with_other_repetitions_are_near_duplicates(docs, prose):
    texts = []
    for i in range(10):
        passage, rest = prose(12, i), prose(60, 100 + i)
        texts += [f"{passage} {rest} {passage}", f"{(passage + ' ') * 60}{rest} {passage}"]
    got = {r.doc_id: r.class_id for r in nd.near_duplicate_groups(docs(texts)).collect()}
    assert [got[i] for i in range(20)] == brute_classes(texts) == [i - i % 2 for i in range(20)]


def pages_of_common_passages():
    """Made-up pages of 30 passages in 3 versions each: nothing in the few similar pairs is rare or near a centre."""
    rng = random.Random(5)
    passage = [[" ".join(f"p{i}v{v}w{k}" for k in range(20)) for v in range(3)] for i in range(30)]

    def changed(page, n):
        chosen = rng.sample(range(30), n)
        return [(v + rng.randrange(1, 3)) % 3 if i in chosen else v for i, v in enumerate(page)]
    pages = [changed([0] * 30, 6) for _ in range(300)]
    pages += [changed(page, 2) for page in pages[:20]]
    return [" ".join(passage[i][v] for i, v in enumerate(page)) for page in pages]


def test_similar_pages_made_of_common_passages_are_all_found(docs, monkeypatch):
    monkeypatch.setattr(nd, "TILE", 64)
    texts = pages_of_common_passages()
    got = {r.doc_id: r.class_id for r in nd.near_duplicate_groups(docs(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_classes(texts)


def test_one_page_of_each_group_made_of_common_passages_is_kept(docs):
    texts = pages_of_common_passages()
    assert sorted(r.doc_id for r in nd.one_per_group(docs(texts)).collect()) == sorted(set(brute_classes(texts)))


def test_rows_of_the_full_comparison_stand_for_texts_not_pairs(docs, monkeypatch):
    staged = {}

    def stage(df, name, write=nd.stage):
        staged[name] = write(df, name)
        return staged[name]
    monkeypatch.setattr(nd, "stage", stage)
    texts = pages_of_common_passages()
    nd.near_duplicate_groups(docs(texts)).collect()
    placed, alike = staged["mixed-buckets"].count(), staged["alike-texts"].selectExpr("count(*)", "sum(size(others))").first()
    assert alike[0] <= placed and alike[1] > alike[0]
    assert staged["further-links"].count() <= alike[0]
