import uuid

import numpy as np
import pytest

from premia import jobs
from premia.operators import boosting
from premia.plans import training

from .conftest import data_dir

PARAMS = {"learning_rate": 0.1, "depth": 4, "l2": 1.0, "random_strength": 0.0, "bagging_temperature": 0.0}


@pytest.fixture(scope="module")
def planted():
    """Codes and a label that depends on two of five inputs."""
    rng = np.random.default_rng(1)
    codes = rng.integers(0, boosting.BINS, (6000, 5)).astype(np.uint8)
    signal = (codes[:, 1] > 20) * 1.0 + (codes[:, 3] > 40) * (codes[:, 1] < 50) * 2.0
    return codes, signal + rng.normal(size=len(codes)) * 0.1


def test_boosting_finds_planted_signal_and_stops(planted):
    codes, label = planted
    model, errors = boosting.fit_ensemble(codes[:5000], label[:5000], codes[5000:], label[5000:], PARAMS, patience=20)
    assert min(errors) < 0.13 and len(errors) == int(np.argmin(errors)) + 1 + 20
    assert set(np.argsort(model.gains)[-2:]) == {1, 3}
    for r in (1, 7, len(errors)):
        off = label[5000:] - model.predict(codes[5000:], r)
        assert np.sqrt(np.mean(off ** 2)) == pytest.approx(errors[r - 1])


def test_first_tree_takes_the_best_splits(planted):
    """Against a plain search over all inputs and cuts of every node."""
    codes, label = planted[0][:800], planted[1][:800]
    model, _ = boosting.fit_ensemble(codes, label, codes, label, {**PARAMS, "depth": 3}, most_rounds=1)
    rest, l2 = label - label.mean(), PARAMS["l2"]

    def grow(rows, depth):
        if depth == 0:
            return [PARAMS["learning_rate"] * rest[rows].sum() / (len(rows) + l2)]
        score = lambda k: rest[k].sum() ** 2 / (len(k) + l2)
        whole = (rows, rows[:0])  # stays whole where no split gains anything
        halves = [whole] + [(rows[codes[rows, f] <= c], rows[codes[rows, f] > c]) for f in range(5) for c in range(boosting.BINS - 1)]
        left, right = max(halves, key=lambda h: score(h[0]) + score(h[1]))
        return grow(left, depth - 1) + grow(right, depth - 1)
    assert model.values[0] == pytest.approx(grow(np.arange(800), 3))


def test_several_inputs_are_summed_in_one_pass():
    """Sums by node, input and bin against a plain sum, for dense inputs, nearly constant ones and a constant one."""
    rng = np.random.default_rng(3)
    codes = np.stack([rng.integers(0, w, 900) * (rng.random(900) < share) for w, share in
                      [(64, 1), (12, 1), (5, 1), (9, 0.05), (3, 1), (1, 1), (40, 0.1), (6, 0.8)]], axis=1).astype(np.uint8)
    binned, pull = boosting.BinnedRows(codes), rng.normal(size=900) + 1j * rng.random(900)
    node, part = rng.integers(0, 4, 900).astype(np.uint8), rng.random(900) < 0.4
    for chosen in (None, part):
        rows = np.arange(900) if chosen is None else np.flatnonzero(chosen)
        whole = np.array([pull[rows][node[rows] == k].sum() for k in range(4)])
        sums = binned.sums(pull, whole, node, chosen)
        for j, (start, end) in enumerate(zip(binned.starts, binned.ends)):
            plain = [[pull[rows][(node[rows] == k) & (codes[rows, j] == b)].sum() for b in range(end - start)] for k in range(4)]
            assert sums[:, start:end] == pytest.approx(np.array(plain))
    assert sorted([*binned.rare, *sum(binned.groups, [])]) == list(range(8)) and len(binned.groups) == 2


def test_forty_trials_per_target(spark):
    trials = jobs.tune_boosted_trees(spark, data_dir("sf0.001")).toPandas()
    assert sorted(trials["trial"]) == sorted([*range(1, 41)] * 2) and (trials["rounds"] >= 1).all()
    for _, own in trials.groupby("target"):
        assert own.loc[own["best"], "val_rmse"].tolist() == [own["val_rmse"].min()]
    assert set(trials["params"][0]) == set(training.SEARCH_SPACE)


def test_several_blocks_make_one_model(spark, monkeypatch):
    monkeypatch.setattr(training, "BLOCK_ROWS", 300)
    data = jobs.training_data(spark, data_dir("sf0.001"))
    fit = training.fit_trees(data, "target_b")
    assert len(fit.ensembles) > 1 and fit.val_rmse[fit.best_round - 1] == min(fit.val_rmse)
    scored = training.tree_predictions(fit, data.train.filter("role = 'val'")).toPandas()
    assert np.sqrt(np.mean((scored["label"] - scored["prediction"]) ** 2)) == pytest.approx(min(fit.val_rmse))
    assert min(fit.val_rmse) < scored["label"].std()


def test_each_ensemble_is_fitted_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "BLOCK_ROWS", 300)

    class Depth(float):
        """A depth that leaves a file whenever a fit reads it."""
        def __int__(self):
            (tmp_path / uuid.uuid4().hex).touch()
            return 3
    data = jobs.training_data(spark, data_dir("sf0.001"))
    fit = training.fit_trees(data, "target_b", {"depth": Depth(3)}, most_rounds=5)
    assert len(list(tmp_path.iterdir())) == len(fit.ensembles) > 1


def test_rows_that_arrive_in_small_batches_are_scored_together(spark, tmp_path):
    data = jobs.training_data(spark, data_dir("sf0.001"))
    fit = training.fit_trees(data, "target_b", most_rounds=5)
    test = data.test.coalesce(1)
    expected = {r["id"]: r["prediction"] for r in training.tree_predictions(fit, test).collect()}

    class Counted(boosting.Ensemble):
        """Leaves a file whenever it scores rows."""
        def predict(self, codes, rounds):
            (tmp_path / uuid.uuid4().hex).touch()
            return boosting.Ensemble.predict(self, codes, rounds)
    fit.ensembles = [Counted(**vars(m)) for m in fit.ensembles]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        scored = {r["id"]: r["prediction"] for r in training.tree_predictions(fit, test).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert scored == expected and len(scored) > 40 and len(list(tmp_path.iterdir())) == len(fit.ensembles)


@pytest.mark.parametrize("fit", [training.ridge, training.additive])
def test_linear_models_score_each_test_row_once(spark, monkeypatch, fit):
    plans = []

    def metrics(scored, measure=training.M.error_metrics):
        plans.append(scored._jdf.queryExecution().optimizedPlan().toString())
        return measure(scored)
    monkeypatch.setattr(training.M, "error_metrics", metrics)
    fit(jobs.training_data(spark, data_dir("sf0.001")))
    assert len(plans) == 1 and plans[0].startswith("Relation")  # read back, not computed by each pass
