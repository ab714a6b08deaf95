"""Coverage gate: which model candidate features are dense enough to use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

# The 23 model candidates, in the order they are reported.
MODEL_CANDIDATES = [
    "ret_1", "ret_5", "ret_20", "volatility_5", "volatility_20", "amount_ma_5",
    "turnover_ma_5", "range_pct", "gap_pct", "main_net_inflow", "main_net_inflow_ratio",
    "xl_net_inflow", "l_net_inflow", "m_net_inflow", "s_net_inflow",
    "main_net_inflow_ma_5", "main_net_inflow_ratio_ma_5", "cn_gov_bond_yield_10y",
    "us_gov_bond_yield_10y", "cn_us_10y_spread", "cn_gov_bond_yield_10y_chg_5",
    "us_gov_bond_yield_10y_chg_5", "cn_yield_curve_10y_2y_chg_5",
]

MIN_COVERAGE = 0.2


def coverage_table(panel: DataFrame, candidates: list[str] | None = None,
                   min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per candidate: position, non-null share over all rows, kept.

    A candidate missing from the panel has coverage 0.  The ``kept`` column
    raises when no candidate passes, so any job that reads it fails.
    """
    names = candidates or MODEL_CANDIDATES
    present = set(panel.columns)
    total = F.count(F.lit(1))
    ratios = [F.try_divide(F.count(F.col(c)), total).alias(c) if c in present
              else F.lit(0.0).alias(c) for c in names]
    wide = panel.agg(*ratios)
    entries = [F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"),
                        F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).cast("double").alias("coverage"))
               for i, c in enumerate(names)]
    long = wide.select(F.inline(F.array(*entries)))
    passed = F.col("coverage") >= F.lit(min_coverage)
    any_kept = F.max(passed.cast("int")).over(Window.partitionBy())
    kept = F.when(any_kept == 1, passed).otherwise(F.raise_error(F.lit("no candidate feature passes the coverage gate")))
    return long.select("feature", F.col("position").cast("int"), "coverage", kept.cast("boolean").alias("kept"))


def kept_features(coverage: DataFrame) -> list[str]:
    """Collect the kept feature names (23 rows at most) in candidate order."""
    rows = coverage.where(F.col("kept")).orderBy("position").select("feature").collect()
    return [r["feature"] for r in rows]


def complete_cases(panel: DataFrame, features: list[str], label: str = "future_rv_5") -> DataFrame:
    """Rows with a label and every kept feature present."""
    return panel.dropna(subset=[label, *features])


def observe_coverage(panel: DataFrame, candidates: list[str] | None = None) -> tuple[DataFrame, Observation]:
    """``panel`` with the gate's counts observed while an action runs over it.

    Writing the returned frame fills the observation with the row count and
    each present candidate's non-null count, so the gate needs no pass of
    its own over the panel.
    """
    names = candidates or MODEL_CANDIDATES
    observation = Observation("coverage_gate")
    counts = [F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in names if c in panel.columns]]
    return panel.observe(observation, *counts), observation


def kept_from_observation(observation: Observation, candidates: list[str] | None = None,
                          min_coverage: float = MIN_COVERAGE) -> list[str]:
    """The kept features, by the same rule as :func:`coverage_table`, from observed counts."""
    names = candidates or MODEL_CANDIDATES
    counts = observation.get
    total = counts["_rows"]
    kept = [c for c in names if total and counts.get(c, 0) / total >= min_coverage]
    if not kept:
        raise ValueError("no candidate feature passes the coverage gate")
    return kept
