from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F
from txnrisk.plans import models


@pytest.fixture(scope="module")
def squares(spark):
    """Rows made up for the test: the label tells whether two numbers lie on the same side of their middle, but for one in twenty."""
    rng = np.random.default_rng(5)
    x = rng.random((3000, 3)).round(3)
    label = ((x[:, 0] > 0.5) == (x[:, 1] > 0.5)) ^ (rng.random(3000) < 0.05)
    return spark.createDataFrame([(i, a.tolist(), float(y)) for i, (a, y) in enumerate(zip(x, label))], "id long, features array<double>, label double").cache()


def test_saved_split_is_not_computed_by_its_readers(squares):
    parts = models.split_rows(squares, ["id"])
    assert "Window" not in parts._jdf.queryExecution().toString()
    assert {r.split: r["count"] for r in parts.groupBy("split").count().collect()} == {"train": 2400, "test": 600}


def test_both_models_are_fitted_side_by_side(squares, monkeypatch):
    """Each fit waits here until the other has begun."""
    both = Barrier(2, timeout=30)
    monkeypatch.setattr(models.models, "fit_logistic_regression", lambda rows: both.wait() >= 0 and "regression")
    monkeypatch.setattr(models.models, "fit_random_forest", lambda rows, *a, **b: both.wait() >= 0 and "forest")
    assert models.fit_models(squares.withColumn("split", F.lit("train")), ["id"], 3, "warehouse")[:2] == ("regression", "forest")
