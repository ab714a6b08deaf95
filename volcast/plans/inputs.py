"""Cleaned inputs shared by every job, each a lazy DataFrame over one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from volcast.operators.features import build_feature_panel
from volcast.operators.targets import add_targets
from volcast.sources.bars import clean_price_bars
from volcast.sources.flows import parse_fund_flows
from volcast.sources.macro import clean_macro_rates
from volcast.sources.spot import liquid_universe, normalize_spot
from volcast.sources.tables import read_table


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_price_bars(read_table(spark, data_dir, "price_bars"))


def parsed_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_fund_flows(read_table(spark, data_dir, "fund_flows"))


def macro_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_macro_rates(read_table(spark, data_dir, "macro_rates"))


def universe(spark: SparkSession, data_dir: str, top_n: int = 150) -> DataFrame:
    return liquid_universe(read_table(spark, data_dir, "spot_quotes"), top_n)


def spot_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_spot(read_table(spark, data_dir, "spot_quotes"))


def target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_targets(clean_panel(spark, data_dir))


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feature_panel(clean_panel(spark, data_dir), parsed_flows(spark, data_dir),
                               macro_rows(spark, data_dir))
