"""Bond yields: one row per date from the newest load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volcast.functions.numeric import nan_to_null
from volcast.sources.tables import MACRO_SERIES

# A row needs at least one of these to be usable.
CORE_YIELDS = ["cn_gov_bond_yield_2y", "cn_gov_bond_yield_10y",
               "us_gov_bond_yield_2y", "us_gov_bond_yield_10y"]


def clean_macro_rates(macro: DataFrame) -> DataFrame:
    """Latest revision of each date, taken whole; NaN as null; empty rows dropped.

    The table is one row per calendar day, so it stays small whatever the
    size of the panels it is joined to.
    """
    best = F.max(F.struct("loaded_at", *MACRO_SERIES)).alias("_best")
    latest = macro.groupBy("trade_date").agg(best).select(
        "trade_date", *[nan_to_null(F.col(f"_best.{c}")).alias(c) for c in MACRO_SERIES])
    return latest.dropna(how="all", subset=CORE_YIELDS)
