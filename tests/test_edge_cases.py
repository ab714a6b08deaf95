"""Hand-computed cases for the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from volcast.operators.asof import asof_join
from volcast.operators.gate import coverage_table, kept_features
from volcast.operators.splits import date_calendar, fold_starts, fold_table, holdout_labels
from volcast.operators.targets import add_targets
from volcast.operators.features import add_flow_averages
from volcast.sources.bars import clean_price_bars
from volcast.sources.spot import liquid_universe
from volcast.sources.tables import SCHEMAS

D0 = dt.date(2024, 1, 1)
RUN = dt.date(2024, 6, 1)
AT = dt.datetime(2024, 6, 1, 17, 0)


def bar(code, day, close, run=RUN, at=AT, **kw):
    row = dict(ts_code=code, ak_symbol="sh" + code[:6], trade_date=D0 + dt.timedelta(days=day), open=close,
               high=close, low=close, close=close, volume=1.0, amount=1.0, outstanding_share=1.0, turnover=1.0,
               run_date=run, ingested_at=at, source_file=f"{code}_{run}")
    row.update(kw)
    return row


def bars_df(spark, rows):
    schema = SCHEMAS["price_bars"]
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


def by_day(df, col):
    return [r[col] for r in df.orderBy("trade_date").collect()]


def test_steady_growth_targets(spark):
    rows = [bar("000001.SH", i, 100 * 1.01 ** i) for i in range(26)]
    out = add_targets(clean_price_bars(bars_df(spark, rows)))
    rv, label = by_day(out, "rv_20"), by_day(out, "future_rv_5")
    g = math.log(1.01)
    assert all(v is None for v in rv[:20]) and all(v == pytest.approx(g) for v in rv[20:])
    assert all(v == pytest.approx(g) for v in label[:21]) and all(v is None for v in label[21:])


def test_new_listing_has_no_window_values(spark):
    rows = [bar("000002.SZ", i, 10.0 + i) for i in range(3)]
    out = add_targets(clean_price_bars(bars_df(spark, rows))).collect()
    assert all(r["rv_20"] is None and r["future_rv_5"] is None for r in out)


def test_bad_prices_become_null(spark):
    rows = [bar("000003.SH", 0, 10.0), bar("000003.SH", 1, 0.0), bar("000003.SH", 2, None),
            bar("000003.SH", 3, float("nan")), bar("000003.SH", 4, 11.0)]
    out = add_targets(clean_price_bars(bars_df(spark, rows)))
    assert by_day(out, "close") == [10.0, None, None, None, 11.0]
    assert all(v is None for v in by_day(out, "ret"))


def test_refetch_keeps_only_the_newest_run(spark):
    old = [bar("000004.SH", i, 5.0, run=dt.date(2024, 5, 1), at=dt.datetime(2024, 5, 1)) for i in range(4)]
    new = [bar("000004.SH", i, 6.0) for i in range(1, 3)]
    # The same file landed twice: exact repeats collapse.
    out = clean_price_bars(bars_df(spark, old + new + new))
    assert [(r["trade_date"], r["close"]) for r in out.orderBy("trade_date").collect()] == [
        (D0 + dt.timedelta(days=1), 6.0), (D0 + dt.timedelta(days=2), 6.0)]


def test_asof_join_takes_whole_rows(spark):
    macro = spark.createDataFrame([(D0 + dt.timedelta(days=1), 5.0), (D0 + dt.timedelta(days=2), None)],
                                  "trade_date date, y double")
    panel = spark.createDataFrame([("X", D0 + dt.timedelta(days=i)) for i in range(4)], "ts_code string, trade_date date")
    out = asof_join(panel, macro, "trade_date", ["y"])
    assert by_day(out, "y") == [None, 5.0, None, None]


def test_missing_flow_day_nulls_five_averages(spark):
    vals = [1.0] * 12
    vals[5] = None
    df = spark.createDataFrame([("X", D0 + dt.timedelta(days=i), v, v) for i, v in enumerate(vals)],
                               "ts_code string, trade_date date, main_net_inflow double, main_net_inflow_ratio double")
    ma = by_day(add_flow_averages(df), "main_net_inflow_ma_5")
    assert ma[:4] == [None] * 4 and ma[4] == 1.0
    assert ma[5:10] == [None] * 5 and ma[10:] == [1.0, 1.0]


def test_gate_boundary(spark):
    rows = [(float(i) if i < 20 else None, float(i) if i < 19 else None) for i in range(100)]
    df = spark.createDataFrame(rows, "a double, b double")
    assert kept_features(coverage_table(df, ["a", "b"])) == ["a"]


def test_gate_fails_when_nothing_passes(spark):
    df = spark.createDataFrame([(None,)] * 10, "a double")
    with pytest.raises(Exception, match="coverage gate"):
        coverage_table(df, ["a"]).collect()


def _calendar(spark, n_dates):
    df = spark.createDataFrame([(D0 + dt.timedelta(days=i),) for i in range(n_dates)], "trade_date date")
    return date_calendar(df)


def test_splits_by_date(spark):
    labels = holdout_labels(_calendar(spark, 10)).collect()
    inner = [r["inner"] for r in sorted(labels, key=lambda r: r["position"])]
    assert inner.count("subtrain") == 6 and inner.count("validation") == 2 and inner.count(None) == 2


def test_folds(spark):
    cal = _calendar(spark, 85)
    folds = fold_table(cal, fold_starts(cal)).orderBy("fold_id").collect()
    assert [(f["fold_id"], f["train_rows"], f["test_rows"]) for f in folds] == [(1, 60, 10), (2, 70, 10)]
    assert folds[-1]["test_end_date"] == D0 + dt.timedelta(days=79)
    short = _calendar(spark, 69)
    with pytest.raises(Exception, match="no walk-forward fold"):
        fold_starts(short).collect()
    with pytest.raises(ValueError):
        fold_starts(cal, step=0)


def test_universe_filter(spark):
    # Made-up snapshot rows: one eligible code and one of each excluded kind.
    rows = [("sh000001", "好公司", "1.5e+09"), ("bj000002", "北交所", "9e9"), ("sz000003", "*ST坏", "8e9"),
            ("sz000004", "将退", "7e9"), ("sh000005", "无量", "-"), ("SZ000006", "大写", "6e9")]
    spot = spark.createDataFrame([(c, n, a, None, 0.0, D0, AT) for c, n, a in rows], SCHEMAS["spot_quotes"])
    out = liquid_universe(spot).collect()
    assert [(r["ts_code"], r["liquidity_rank"], r["turnover_amount"]) for r in out] == [("000001.SH", 1, 1.5e9)]


def test_global_row_number_matches_a_single_ordered_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from volcast.functions.windows import global_row_number

    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("a"), F.col("id").cast("string").alias("k"))
    order = [F.col("a").desc(), F.col("k").asc()]
    got = global_row_number(df, order, "n")
    want = df.withColumn("n", F.row_number().over(Window.orderBy(*order)).cast("int"))
    assert got.count() == 5000
    assert got.exceptAll(want).isEmpty()


def test_observed_gate_keeps_the_same_features(spark, small_dir):
    from volcast.operators.gate import coverage_table, kept_features, kept_from_observation, observe_coverage
    from volcast.plans import inputs

    panel = inputs.feature_rows(spark, small_dir)
    observed, coverage = observe_coverage(panel)
    observed.write.format("noop").mode("overwrite").save()
    assert kept_from_observation(coverage) == kept_features(coverage_table(panel))


def test_asof_join_matches_brute_force_at_the_edges(spark):
    import datetime as dt

    from volcast.operators.asof import asof_join

    d = dt.date
    # Made-up series with a gap, a row of nulls and a last date before some fact dates.
    series = spark.createDataFrame(
        [(d(2020, 1, 6), 1.0, None), (d(2020, 1, 8), None, None), (d(2020, 1, 13), 3.0, 30.0)],
        "trade_date date, a double, b double")
    facts = spark.createDataFrame(
        [("x", d(2020, 1, 1)), ("x", d(2020, 1, 6)), ("x", d(2020, 1, 7)), ("y", d(2020, 1, 8)),
         ("y", d(2020, 1, 10)), ("y", d(2020, 1, 13)), ("z", d(2020, 2, 1)), ("z", d(2020, 1, 6))],
        "ts_code string, trade_date date")
    got = {(r["ts_code"], r["trade_date"]): (r["a"], r["b"])
           for r in asof_join(facts, series, "trade_date", ["a", "b"]).collect()}
    rows = sorted(series.collect(), key=lambda r: r["trade_date"])
    for f in facts.collect():
        before = [r for r in rows if r["trade_date"] <= f["trade_date"]]
        want = (before[-1]["a"], before[-1]["b"]) if before else (None, None)
        assert got[(f["ts_code"], f["trade_date"])] == want
    assert len(got) == facts.count()
