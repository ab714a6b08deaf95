"""Boosted-tree jobs, the bucketed store and the CSV round trip."""

from __future__ import annotations

import glob
import os
import warnings

import pytest
from volcast.plans import modeling
from volcast.session import scratch_path
from volcast.sources import store
from volcast.sources.store import read_store, replace_keys


@pytest.fixture(scope="module")
def model_data(spark, small_dir):
    return modeling.prepare(spark, small_dir)


def test_replace_keys_rewrites_only_changed_keys(spark):
    path = scratch_path(spark, "test-store")
    first = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], "ts_code string, v int")
    assert replace_keys(spark, path, first, first, rows_per_bucket=2) > 0
    update = spark.createDataFrame([("a", 10), ("d", 5)], "ts_code string, v int")
    replace_keys(spark, path, update, update, rows_per_bucket=2)
    rows = sorted((r["ts_code"], r["v"]) for r in read_store(spark, path).collect())
    assert rows == [("a", 10), ("b", 3), ("c", 4), ("d", 5)]
    # The same update again changes nothing; no keys means no write.
    replace_keys(spark, path, update, update, rows_per_bucket=2)
    assert read_store(spark, path).count() == 4
    assert replace_keys(spark, path, update.limit(0), update.limit(0), rows_per_bucket=2) == 0


def test_store_grows_deletes_and_survives_a_stop_before_the_switch(spark, monkeypatch):
    path = scratch_path(spark, "test-store")
    rows = spark.range(40).selectExpr("concat('s', id) as ts_code", "id as v")
    replace_keys(spark, path, rows.limit(3), rows.limit(3), rows_per_bucket=5)
    assert {part["buckets"] for part in store.current_version(spark, path)} == {1}
    replace_keys(spark, path, rows, rows, rows_per_bucket=5)
    assert {part["buckets"] for part in store.current_version(spark, path)} == {16}
    update = rows.where("v < 2").selectExpr("ts_code", "v + 100 as v")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "_switch", stop)
        with pytest.raises(RuntimeError):
            replace_keys(spark, path, update, update, rows_per_bucket=5)
    assert sorted(r["v"] for r in read_store(spark, path).collect()) == list(range(40))
    replace_keys(spark, path, update, update, rows_per_bucket=5)
    assert sorted(r["v"] for r in read_store(spark, path).collect()) == [*range(2, 40), 100, 101]
    replace_keys(spark, path, rows, rows.limit(0), rows_per_bucket=5)
    assert read_store(spark, path) is None


def test_walk_forward_summary_agrees_with_fold_predictions(spark, small_dir):
    import math

    summary = modeling.walk_forward_summary(spark, small_dir).collect()
    preds = modeling.walk_forward_ols(spark, small_dir).toPandas()
    ols = [r for r in summary if r["model"] == "ols"]
    folds = {r["fold_id"]: r for r in ols if r["fold_id"] is not None}
    pooled = [r for r in ols if r["fold_id"] is None]
    assert len(pooled) == 1 and set(folds) == set(preds["fold_id"])
    assert pooled[0]["test_rows"] == sum(r["test_rows"] for r in folds.values()) == len(preds)
    for fold_id, group in preds.groupby("fold_id"):
        err = group["pred"] - group["future_rv_5"]
        assert math.isclose(folds[fold_id]["rmse"], math.sqrt((err ** 2).mean()), rel_tol=1e-9)
        assert math.isclose(folds[fold_id]["mae"], err.abs().mean(), rel_tol=1e-9)
    err = preds["pred"] - preds["future_rv_5"]
    assert math.isclose(pooled[0]["rmse"], math.sqrt((err ** 2).mean()), rel_tol=1e-9)
    assert {r["model"] for r in summary} == {"ols", "ridge"}
