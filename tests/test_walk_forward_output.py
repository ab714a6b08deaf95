"""Backtests store their predictions, fold table and pooled metrics."""

from volcast.plans import modeling
from volcast.session import scratch_path
from volcast.sources.store import stored_table


def test_backtest_is_stored_whole(spark, small_dir):
    path = scratch_path(spark, "test-backtest")
    found = modeling.walk_forward_ols(spark, small_dir, out=path)
    folds = stored_table(spark, f"{path}/folds")
    assert found.count() == folds.selectExpr("sum(test_rows)").first()[0] > 0
    pooled = stored_table(spark, f"{path}/pooled").first()
    error = found.selectExpr(f"avg(abs(pred - {modeling.LABEL}))").first()[0]
    assert abs(pooled["mae"] - error) < 1e-9
