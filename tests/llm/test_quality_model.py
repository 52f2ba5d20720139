import os
import re

import numpy as np
import pytest

from premia.llm import quality_model as qm

from .conftest import ODD_TEXTS


def test_accuracies_are_estimated_without_the_truth():
    rng = np.random.default_rng(1)
    truth = rng.random(20000) < 0.2
    votes = [np.where(rng.random(20000) < 0.3, -1, np.where(rng.random(20000) < a, truth, ~truth)) for a in (0.95, 0.8, 0.7, 0.9)]
    rows = [",".join(map(str, v)) for v in np.stack(votes, 1).tolist()]
    patterns = dict(zip(*np.unique(rows, return_counts=True)))
    known = qm.posteriors(patterns)
    assert np.mean([(known[r] > 0.5) == t for r, t in zip(rows, truth)]) > 0.93


@pytest.mark.parametrize("with_labels", [True, False])
def test_held_out_labels_are_predicted(spark, with_labels):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    held_out = labels.filter("doc_id % 3 = 0")
    rows = qm.classify(docs, labels.filter("doc_id % 3 <> 0") if with_labels else None).join(held_out.withColumnRenamed("toxic", "truth"), "doc_id").collect()
    # The labels themselves hold errors, so those that the text bears out count for recall.
    insults = {x for v in qm.INSULTS.values() for x in v}
    texts = {r.doc_id: r.text for r in docs.join(held_out, "doc_id").select("doc_id", "text").collect()}
    toxic = [r for r in rows if r.truth and len(insults & set(re.findall("[a-z]+", texts[r.doc_id].lower()))) >= 2]
    fine = [r for r in rows if not r.truth and not insults & set(re.findall("[a-z]+", texts[r.doc_id].lower()))]
    odd = re.compile(r"[#*$%&|!]{2}|\||\b(\w+)[.,]? \1[.,]? \1\b", re.IGNORECASE)
    junk = [r for r in rows if not r.quality and len(odd.findall(texts[r.doc_id])) > 5]
    good = [r for r in rows if r.quality and not odd.search(texts[r.doc_id])]
    shares = [np.mean([r.toxic for r in toxic]), np.mean([r.toxic for r in fine]),
              np.mean([r.junk_score >= qm.THRESHOLD for r in junk]), np.mean([r.junk_score >= qm.THRESHOLD for r in good])]
    print(len(toxic), len(fine), len(junk), len(good), shares)
    assert shares[0] > 0.9 and shares[1] < 0.01 and shares[2] > (0.85 if with_labels else 0.75) and shares[3] < 0.01


def test_odd_texts(docs):
    rows = {r.doc_id: r for r in qm.classify(docs(ODD_TEXTS)).collect()}
    assert len(rows) == len(ODD_TEXTS) and not rows[0].kept and not rows[1].toxic
    assert qm.classify(docs([])).count() == 0


def test_labels_are_joined_to_votes_not_to_texts(spark, docs, monkeypatch):
    plans = {}

    def stage(df, name, write=qm.stage):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(df, name)
    monkeypatch.setattr(qm, "stage", stage)
    labels = spark.createDataFrame([(0, 0, True), (2, 1, False)], "doc_id long, quality int, toxic boolean")
    qm.train(docs(ODD_TEXTS), labels)
    assert 0 <= plans["votes"].find("Join") < plans["votes"].find("MapInArrow")
