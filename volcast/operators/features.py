"""The feature store: price, fund-flow and macro features per symbol and date.

One lazy plan: clean bars joined to parsed flows on ``(ts_code, trade_date)``
(both already hash-partitioned on that pair by their own de-duplication), every
rolling value computed in one pass of windows partitioned by symbol, then the
yields attached through a broadcast as-of mapping.  The yields come last so that
their columns are not shuffled and sorted with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volcast.functions.windows import full_mean, full_rms, ratio_change, symbol_window
from volcast.operators.asof import asof_join
from volcast.operators.targets import add_targets
from volcast.sources.tables import BAR_MEASURES, MACRO_SERIES

PRICE_FEATURES = ["ret_1", "ret_5", "ret_20", "volatility_5", "volatility_20",
                  "amount_ma_5", "turnover_ma_5", "range_pct", "gap_pct"]

FLOW_FEATURES = ["main_net_inflow", "main_net_inflow_ratio", "xl_net_inflow", "l_net_inflow",
                 "m_net_inflow", "s_net_inflow", "main_net_inflow_ma_5", "main_net_inflow_ratio_ma_5"]

MACRO_CHANGE_SOURCES = ["cn_gov_bond_yield_10y", "us_gov_bond_yield_10y",
                        "cn_yield_curve_10y_2y", "us_yield_curve_10y_2y"]

MACRO_FEATURES = [*MACRO_SERIES, "cn_us_10y_spread", "cn_us_2y_spread",
                  *[f"{c}_chg_5" for c in MACRO_CHANGE_SOURCES]]

ALL_FEATURES = PRICE_FEATURES + FLOW_FEATURES + MACRO_FEATURES

PANEL_BAR_COLUMNS = ["ts_code", "trade_date", "ak_symbol", *BAR_MEASURES, "run_date"]


def add_price_features(df: DataFrame) -> DataFrame:
    """Nine price and liquidity features; needs ``ret`` and ``log_ret``.

    ``ret_1`` is the previous row's return, not today's.  Every rolling value
    is null unless its whole frame is present.
    """
    w = symbol_window()
    close, r = F.col("close"), F.col("log_ret")
    prev_close = F.lag("close").over(w)
    return df.select(
        "*",
        F.lag("ret").over(w).alias("ret_1"),
        ratio_change(close, w, 5).alias("ret_5"),
        ratio_change(close, w, 20).alias("ret_20"),
        full_rms(r, w, -4, 0).alias("volatility_5"),
        full_rms(r, w, -19, 0).alias("volatility_20"),
        full_mean(F.col("amount"), w, -4, 0).alias("amount_ma_5"),
        full_mean(F.col("turnover"), w, -4, 0).alias("turnover_ma_5"),
        F.try_divide(F.col("high") - F.col("low"), close).alias("range_pct"),
        F.try_divide(F.col("open") - prev_close, prev_close).alias("gap_pct"),
    )


def attach_flows(panel: DataFrame, flows: DataFrame) -> DataFrame:
    """Left join of panel rows to parsed flows; unmatched rows get nulls."""
    picked = flows.select("ts_code", "trade_date", *FLOW_FEATURES[:6])
    return panel.join(picked, ["ts_code", "trade_date"], "left")


def add_flow_averages(df: DataFrame) -> DataFrame:
    """Five-row means of main flow, taken over panel rows after the join.

    A panel day without a flow row therefore nulls five averages.
    """
    w = symbol_window()
    return df.select(
        "*",
        full_mean(F.col("main_net_inflow"), w, -4, 0).alias("main_net_inflow_ma_5"),
        full_mean(F.col("main_net_inflow_ratio"), w, -4, 0).alias("main_net_inflow_ratio_ma_5"))


def macro_feature_rows(macro: DataFrame) -> DataFrame:
    """Spreads and five-row changes on the yields' own calendar.

    The calendar has one row per day, so the single ordered window is small.
    """
    w = Window.orderBy("trade_date")
    changes = [(F.col(c) - F.lag(c, 5).over(w)).alias(f"{c}_chg_5") for c in MACRO_CHANGE_SOURCES]
    return macro.select(
        "trade_date", *MACRO_SERIES,
        (F.col("cn_gov_bond_yield_10y") - F.col("us_gov_bond_yield_10y")).alias("cn_us_10y_spread"),
        (F.col("cn_gov_bond_yield_2y") - F.col("us_gov_bond_yield_2y")).alias("cn_us_2y_spread"),
        *changes)


def attach_macro(panel: DataFrame, macro: DataFrame) -> DataFrame:
    """Each panel row takes the whole macro feature row dated on or before it."""
    return asof_join(panel, macro_feature_rows(macro), "trade_date", MACRO_FEATURES)


def build_feature_panel(clean_panel: DataFrame, flows: DataFrame, macro: DataFrame,
                        vol_window: int = 20, target_window: int = 5) -> DataFrame:
    """Clean panel to label plus 33 features, one row per panel row.

    Windows see each symbol's whole history; nothing is filtered first.
    """
    targets = add_targets(attach_flows(clean_panel, flows), vol_window, target_window)
    featured = attach_macro(add_flow_averages(add_price_features(targets)), macro)
    return featured.select(*PANEL_BAR_COLUMNS, "ret", "log_ret", "rv_20", "future_rv_5", *ALL_FEATURES)
