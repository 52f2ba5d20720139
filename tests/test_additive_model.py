import numpy as np
import pytest

from premia import jobs
from premia.operators import models

from .conftest import data_dir


def test_coefficients_equal_a_solution_in_numpy(spark):
    train = jobs.training_data(spark, data_dir("sf0.001")).train
    model = models.fit_additive(train.repartition(13), "target_b")
    inputs, names = models.additive_terms(model["ranges"])
    rows = train.select(*[models.numeric(c).alias(c) for c in inputs], "target_b").toPandas()
    x = models.additive_design_builder(model["ranges"])(rows[inputs].to_numpy(float))
    root = np.linalg.cholesky(models.additive_penalty(names)).T  # penalties as further rows of the design
    want = np.linalg.lstsq(np.vstack([x, root]), np.concatenate([rows["target_b"], np.zeros(len(names))]), rcond=None)[0]
    assert model["n"] == len(rows) and x @ np.array(model["coefficients"]) == pytest.approx(x @ want, abs=1e-6)
    got = train.select(models.additive_prediction(model).alias("p")).toPandas()["p"]
    assert sorted(got) == pytest.approx(sorted(x @ want), abs=1e-6)
    assert np.mean((rows["target_b"] - x @ want) ** 2) < np.var(rows["target_b"])


def test_sums_of_an_empty_table_are_refused(spark):
    with pytest.raises(ValueError, match="no training rows"):
        models.gram(spark.createDataFrame([], "a double, y double"), ["a"], "y")
