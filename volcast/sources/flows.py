"""Vendor fund-flow text to one numeric row per symbol and trade date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volcast.functions.numeric import parse_decimal
from volcast.sources.bars import newest_run_rows
from volcast.sources.tables import FLOW_MEASURES

PARSED_FLOW_COLUMNS = ["ts_code", "trade_date", *FLOW_MEASURES, "run_date"]


def parse_fund_flows(flows: DataFrame) -> DataFrame:
    """Parse the twelve text measures and keep each symbol's newest run.

    Text is trimmed; only decimal numbers parse ('-', '', 'NaN', '12%' and
    other text become null).  When one run holds a date twice, the row with
    more parsed measures wins, then the larger main net inflow.
    """
    return newest_flow_rows(parse_measures(flows))


def parse_measures(flows: DataFrame) -> DataFrame:
    """The vendor's text measures as numbers, row by row."""
    return flows.select("ts_code", "trade_date", "run_date",
                        *[parse_decimal(F.col(m), trim=True).alias(m) for m in FLOW_MEASURES])


def newest_flow_rows(parsed: DataFrame) -> DataFrame:
    """One row per symbol and date from each symbol's newest run, out of parsed rows.

    Rows picked earlier can compete again with new ones, so a stored table
    can be brought up to date without the text it came from.
    """
    filled = sum(F.col(m).isNotNull().cast("int") for m in FLOW_MEASURES)
    parsed = parsed.withColumn("_filled", filled)
    picked = newest_run_rows(
        parsed, "ts_code", "trade_date",
        ranking=["run_date", "_filled", "main_net_inflow"],
        carried=FLOW_MEASURES)
    return picked.select(*PARSED_FLOW_COLUMNS)
