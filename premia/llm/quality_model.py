"""Quality and toxicity classifiers learned from overlapping weak labellers.

Simple rules vote on every document or abstain.  Expectation-maximisation on
how often each combination of votes occurs estimates each rule's accuracy
without knowing the truth, and gives each combination a probability.  The
number of combinations is fixed by the rules, so the counts cover all
documents however many there are.  A linear scorer on hashed words and word
forms then learns those probabilities from a bounded sample of documents and
scores every whole text, also where all rules abstain.  People's labels, where
a table of them is given, are one more voter.

Defined cases: a null or wordless text has low quality and is not toxic;
missing labels are abstentions; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.llm import words as w
from premia.session import stage

INSULTS = {
    "person": "idiot idiots moron morons loser losers clown clowns scum fool fools dumbass bastard imbecile".split(),
    "judgement": "stupid worthless disgusting pathetic dumb filthy trash garbage vile".split(),
}
TASKS = ("junk", "toxic")
SAMPLE = 12_000        # documents that the scorers are trained on
THRESHOLD = 0.3        # a document scoring above it for junk or toxicity is not kept
BUCKETS = 1 << 18
FORMS = 64             # hashed word forms besides
MIN_DEVIATIONS = 5    # how far from chance a word must be to become a feature
ROUNDS, STEP, SHRINK = 200, 0.2, 1e-5


def _votes(found: w.Words, toxic: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Per task the votes of every rule on every text: 1 for, 0 against, -1 abstains."""
    n, text = found.counts, found.text_of
    share = lambda mark: np.bincount(text, mark, n.size) / np.maximum(n, 1)
    total = lambda table: (c := np.concatenate([[0], np.cumsum(table[found.data])]))[found.ends] - c[found.starts]
    value = found.hashes(w.LOWER)
    capital, letter, symbol = total(_CAPITAL), total(_LETTER), total(_SYMBOL)
    again = np.zeros(value.size)
    again[1:] = (value[1:] == value[:-1]) & (text[1:] == text[:-1])
    vote = lambda x, low, high: np.where(x > high, 1, np.where(x < low, 0, -1))
    junk = [vote(share(symbol > 0), 0.02, 0.1), vote(share((capital > 1) & (capital == letter)), 0.05, 0.3),
            vote(share(again), 0.02, 0.1), np.where(n < 5, 1, -1)]
    insults = [np.bincount(text, np.isin(value, t), n.size) for t in toxic.values()]
    harm = [vote(i, 1, 1) for i in [sum(insults), *insults]]  # a single insult may be a mention: no vote
    return {"junk": np.stack(junk, 1), "toxic": np.stack(harm, 1)}


_CAPITAL, _LETTER, _SYMBOL = (np.zeros(256, np.int64) for _ in range(3))
_CAPITAL[0x41:0x5B] = 1
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
_SYMBOL[[ord(c) for c in "#*$%&|<>{}[]\\^~=!"]] = 1


def features(found: w.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed words of each text as (text, bucket, value), and shares of word forms after them."""
    value, text, n = found.hashes(w.LOWER), found.text_of, found.counts
    word = np.unique(text * BUCKETS + (value & np.uint64(BUCKETS - 1)).astype(np.int64))
    length = np.minimum(found.ends - found.starts, 7)
    kind = np.digitize(found.data[np.stack([found.starts, found.ends - 1])], [0x30, 0x3A, 0x41, 0x5B, 0x61, 0x7B, 0x80])
    kind = np.array([0, 1, 0, 2, 0, 3, 0, 3])[kind]  # other, digit, capital, small letter
    same = np.zeros(text.size, np.int64)
    same[1:] = (value[1:] == value[:-1]) & (text[1:] == text[:-1])
    form = np.where(same > 0, FORMS - 1, (kind[0] * 4 + kind[1]) * 2 + (length > 6))
    forms, count = np.unique(text * FORMS + form, return_counts=True)
    at = forms // FORMS
    return (np.concatenate([word // BUCKETS, at]), np.concatenate([word % BUCKETS, BUCKETS + forms % FORMS]),
            np.concatenate([np.ones(word.size), 8 * count / np.maximum(n[at], 1)]))


def _vote_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic = {k: w.words(pa.array([" ".join(v)], pa.large_string())).hashes() for k, v in INSULTS.items()}
    for batch in batches:
        for texts, ids in w.pieces(batch.column(1), batch.column(0)):
            votes = _votes(w.words(texts), toxic)
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array([",".join(map(str, v)) for v in votes[t].tolist()]) for t in TASKS)], ["doc_id", *TASKS])


def posteriors(patterns: dict[str, int], prior: float = 0.1, rounds: int = 200) -> dict[str, float]:
    """Probability of each vote combination, with every voter's accuracy estimated from the counts alone."""
    votes = np.array([[int(v) for v in p.split(",")] for p in patterns])
    count = np.array(list(patterns.values()), float)
    start = (0.02, 0.4)  # a rule seldom fires on good documents, and need not know every kind of bad ones
    hit = np.tile(np.array(start)[:, None], votes.shape[1])  # P(vote 1 | truth 0 and 1, not abstaining)
    for _ in range(rounds):
        log = np.stack([np.where(votes < 0, 0, np.log(np.where(votes == 1, hit[t], 1 - hit[t]))).sum(1) for t in (0, 1)])
        odds = log[1] - log[0] + np.log(prior / (1 - prior))
        p = 1 / (1 + np.exp(-np.clip(odds, -40, 40)))
        for t, weight in ((0, count * (1 - p)), (1, count * p)):
            voted = weight @ (votes >= 0)
            hit[t] = (weight @ (votes == 1) + start[t]) / (voted + 1)
        # A voter is taken to be better than chance, which keeps the two sides from changing places.
        hit[1] = np.maximum(hit[1], hit[0] + 1e-3).clip(1e-4, 1 - 1e-4)
        hit[0] = hit[0].clip(1e-4, 1 - 1e-4)
        prior = float(np.clip((count @ p) / count.sum(), 1e-4, 0.5))
    return dict(zip(patterns, p.tolist()))


def _fit(rows: list[np.ndarray], target: np.ndarray) -> np.ndarray:
    """Logistic regression on the sampled documents' features; the last weight is the intercept."""
    text, bucket, value = rows
    # Words that stand in documents of either side as chance has it only help to learn the sample by heart.
    seen, mean = np.bincount(bucket, minlength=BUCKETS + FORMS), target.mean()
    surplus = np.bincount(bucket, target[text] - mean, BUCKETS + FORMS)
    useful = np.abs(surplus) > MIN_DEVIATIONS * np.sqrt(seen * mean * (1 - mean)) + 1
    useful[BUCKETS:] = True
    text, bucket, value = (x[useful[bucket]] for x in (text, bucket, value))
    weights, squares = np.zeros(BUCKETS + FORMS + 1), np.full(BUCKETS + FORMS + 1, 1e-6)
    for _ in range(ROUNDS):
        score = np.bincount(text, weights[bucket] * value, target.size) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target) / target.size
        slope = np.append(np.bincount(bucket, error[text] * value, BUCKETS + FORMS), error.sum())
        slope[:-1] += SHRINK * weights[:-1]
        squares += slope ** 2
        weights -= STEP * slope / np.sqrt(squares)
    return weights


def _scorer(weights: dict[str, np.ndarray]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, ids in w.pieces(batch.column(1), batch.column(0)):
                found = w.words(texts)
                text, bucket, value = features(found)
                out = []
                for task in TASKS:
                    total = np.bincount(text, weights[task][bucket] * value, found.counts.size) + weights[task][-1]
                    out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
                out[0] = np.where(found.counts == 0, 1.0, out[0])
                out[1] = np.where(found.counts == 0, 0.0, out[1])
                yield pa.RecordBatch.from_arrays([ids, pa.array(found.counts, pa.int64()), *map(pa.array, out)],
                                                 ["doc_id", "n_words", *TASKS])
    return score


def with_people(votes: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The rules' votes with people's labels as the last one; only votes are joined, the texts stay where they are."""
    said = {"junk": F.lit(-1), "toxic": F.lit(-1)}
    if labels is not None:
        people = labels.groupBy("doc_id").agg((1 - F.min("quality")).cast("int").alias("says_junk"),
                                              F.max("toxic").cast("int").alias("says_toxic"))
        votes = votes.join(people, "doc_id", "left")
        said = {task: F.coalesce(f"says_{task}", F.lit(-1)) for task in TASKS}
    return votes.select("doc_id", *[F.concat_ws(",", task, said[task].cast("string")).alias(task) for task in TASKS])


def train(docs: DataFrame, labels: DataFrame | None = None, sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Weights per task, from all documents' votes and ``sample`` documents chosen by the hash of their id."""
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    votes = with_people(docs.mapInArrow(_vote_rows, "doc_id bigint, junk string, toxic string"), labels)
    votes = stage(votes, "votes")
    chosen = votes.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect()
    if not chosen:
        return {task: np.zeros(BUCKETS + FORMS + 1) for task in TASKS}
    texts = docs.join(F.broadcast(votes.sparkSession.createDataFrame([(r.doc_id,) for r in chosen], "doc_id bigint")), "doc_id")
    place = {r.doc_id: i for i, r in enumerate(chosen)}
    parts = texts.mapInArrow(_sample_features, "doc_id bigint, bucket int, value float").toArrow()
    ids, at = np.unique(parts["doc_id"].to_numpy(), return_inverse=True)
    rows = [np.array([place[i] for i in ids], np.int64)[at], parts["bucket"].to_numpy(), parts["value"].to_numpy()]
    weights = {}
    for task in TASKS:
        known = posteriors({r[0]: r[1] for r in votes.groupBy(task).count().collect()})
        weights[task] = _fit(rows, np.array([known[r[task]] for r in chosen]))
    return weights


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, ids in w.pieces(batch.column(1), batch.column(0)):
            text, bucket, value = features(w.words(texts))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(text)), pa.array(bucket.astype(np.int32)),
                                              pa.array(value.astype(np.float32))], ["doc_id", "bucket", "value"])


def classify(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """One row per document: its words, the probabilities of junk and toxicity, and whether it is ``kept``."""
    scores = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _scorer(train(docs, labels)), "doc_id bigint, n_words bigint, junk double, toxic double")
    return scores.select("doc_id", "n_words", F.col("junk").alias("junk_score"), F.col("toxic").alias("toxic_score"),
                         (F.col("toxic") >= THRESHOLD).alias("toxic"), ((F.col("toxic") < THRESHOLD) & (F.col("junk") < THRESHOLD)).alias("kept"))
