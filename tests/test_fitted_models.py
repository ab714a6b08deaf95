"""Forecasts, diagnostics of real predictions, run history and the sorted panel."""

import math

import pytest

from pyspark.sql import functions as F
from volcast.plans import  modeling
from volcast.session import scratch_path
from volcast.sources.store import stored_table


def test_saved_models_name_absent_features_and_empty_tables(spark, small_dir):
    path = scratch_path(spark, "test-ridge")
    terms = [r["term"] for r in modeling.ridge_serving_fit(spark, small_dir, out=path).collect()]
    model = modeling.load_linear_model(spark, path)
    assert [*model.features, "(intercept)"] == terms
    panel = modeling.prepare(spark, small_dir).panel
    with pytest.raises(ValueError, match=model.features[0]):
        modeling.align_features(panel.drop(model.features[0]), model.features)
    with pytest.raises(ValueError, match="no row"):
        modeling.align_features(panel.withColumn(model.features[0], F.lit(None).cast("double")), model.features)
    complete = modeling.align_features(panel, model.features)
    assert complete.count() == panel.dropna(subset=model.features).count() > 0


def test_linear_holdouts_store_their_metrics_and_trials(spark, small_dir):
    path = scratch_path(spark, "test-holdout")
    for _ in range(2):  # a rerun leaves one result
        predictions = modeling.ridge_holdout(spark, small_dir, out=path)
    assert stored_table(spark, f"{path}/predictions").count() == predictions.count()
    wanted = {r["split"]: r for r in modeling.holdout_metrics(spark, small_dir).where("model = 'ridge'").collect()}
    for row in stored_table(spark, f"{path}/metrics").collect():
        assert row["rows"] == wanted[row["split"]]["rows"] and math.isclose(row["rmse"], wanted[row["split"]]["rmse"], rel_tol=1e-9)
    trials = stored_table(spark, f"{path}/trials").where("chosen").collect()
    assert [r["alpha"] for r in trials] == [predictions.first()["alpha"]]
