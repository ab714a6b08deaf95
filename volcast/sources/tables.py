"""Declared schemas of the landed tables and a reader for them.

Schemas are declared rather than inferred so that a malformed file fails at
the scan instead of silently changing a column's type downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _F, _TS, _L = T.StringType(), T.DateType(), T.DoubleType(), T.TimestampNTZType(), T.LongType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


BAR_MEASURES = ["open", "high", "low", "close", "volume", "amount", "outstanding_share", "turnover"]

FLOW_MEASURES = [
    "flow_close", "flow_pct_chg",
    "main_net_inflow", "main_net_inflow_ratio",
    "xl_net_inflow", "xl_net_inflow_ratio",
    "l_net_inflow", "l_net_inflow_ratio",
    "m_net_inflow", "m_net_inflow_ratio",
    "s_net_inflow", "s_net_inflow_ratio",
]

MACRO_SERIES = [
    "cn_gov_bond_yield_2y", "cn_gov_bond_yield_5y", "cn_gov_bond_yield_10y",
    "cn_gov_bond_yield_30y", "cn_yield_curve_10y_2y",
    "us_gov_bond_yield_2y", "us_gov_bond_yield_5y", "us_gov_bond_yield_10y",
    "us_gov_bond_yield_30y", "us_yield_curve_10y_2y",
]

SCHEMAS: dict[str, T.StructType] = {
    "spot_quotes": _schema(
        ("code", _S), ("name", _S), ("amount", _S), ("latest_price", _F),
        ("pct_change", _F), ("snapshot_date", _D), ("fetched_at", _TS)),
    "price_bars": _schema(
        ("ts_code", _S), ("ak_symbol", _S), ("trade_date", _D),
        *[(m, _F) for m in BAR_MEASURES],
        ("run_date", _D), ("ingested_at", _TS), ("source_file", _S)),
    "fund_flows": _schema(
        ("ts_code", _S), ("trade_date", _D), *[(m, _S) for m in FLOW_MEASURES], ("run_date", _D)),
    "flow_landings": _schema(
        ("ts_code", _S), ("trade_date", _D), *[(m, _S) for m in FLOW_MEASURES], ("run_date", _D),
        ("landed_at", _TS), ("source_file", _S)),
    "macro_rates": _schema(
        ("trade_date", _D), *[(m, _F) for m in MACRO_SERIES], ("loaded_at", _TS)),
    "basket_registry": _schema(
        ("basket_name", _S), ("ts_code_list", T.ArrayType(_S, True)), ("updated_at", _TS)),
    "basket_edits": _schema(
        ("edit_id", _L), ("requested_at", _TS), ("action", _S), ("basket_name", _S),
        ("new_name", _S), ("ts_code_list", T.ArrayType(_S, True))),
    "fetch_requests": _schema(
        ("request_id", _L), ("ts_code", _S), ("dataset", _S), ("run_date", _D),
        ("requested_at", _TS), ("mode", _S)),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table (a Parquet file or folder named ``<name>.parquet``)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(path)
