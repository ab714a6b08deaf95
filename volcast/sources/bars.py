"""Landed daily bars to the clean panel: one row per symbol and trade date.

A refetch restates a symbol's whole history with a new adjustment factor, so
only the symbol's newest run survives, whole; dates that only an older run
has are dropped too.  Within that run the latest landing of each date wins
and exact repeats collapse.

Plan shape: the newest run of each symbol is a two-column aggregate over
the scan.  It has one row per symbol, so it is broadcast and the landed rows
need no shuffle to meet it; a semi join on ``(ts_code, run_date)`` drops every
older run -- most of a hot, often refetched symbol's rows -- before any
wide shuffle.  One aggregation keyed by ``(ts_code, trade_date)`` then picks
each date's newest landing with a map-side partial aggregate, so repeated
files collapse before the shuffle and a hot symbol is spread over its
dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volcast.functions.numeric import nan_to_null, null_if_not_positive
from volcast.sources.tables import BAR_MEASURES

CLEAN_PANEL_COLUMNS = ["ts_code", "trade_date", "ak_symbol", *BAR_MEASURES, "run_date"]


def newest_run_rows(df: DataFrame, key: str, date: str, ranking: list[str],
                    carried: list[str]) -> DataFrame:
    """Keep each key's newest run and, within it, one row per date.

    ``ranking`` orders the candidates of a ``(key, date)`` pair, most
    important first and starting with ``run_date``; the largest wins.  The
    remaining ``carried`` columns break any tie deterministically.
    """
    order = list(ranking) + [c for c in carried if c not in ranking]
    # Rows of older runs can never win, so they are dropped before the
    # per-date pick; the newest run per key is a two-column aggregate with a
    # map-side partial step.
    newest = df.groupBy(key).agg(F.max("run_date").alias("run_date"))
    current = df.join(F.broadcast(newest), [key, "run_date"], "left_semi")
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return (current.groupBy(key, date).agg(best)
            .select(key, date, *[F.col(f"_best.{c}").alias(c) for c in order]))


def clean_price_bars(bars: DataFrame) -> DataFrame:
    """Clean panel of landed bars (see module docstring).

    NaN in any measure becomes null and a close of zero or below becomes
    null; other values pass unchanged.
    """
    picked = newest_run_rows(
        bars, "ts_code", "trade_date",
        ranking=["run_date", "ingested_at"],
        carried=["source_file", "ak_symbol", *BAR_MEASURES])
    cleaned = [nan_to_null(F.col(m)).alias(m) for m in BAR_MEASURES]
    out = picked.select("ts_code", "trade_date", "ak_symbol", *cleaned, "run_date")
    return out.withColumn("close", null_if_not_positive(F.col("close")))
