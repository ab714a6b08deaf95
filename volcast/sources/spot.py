"""Market snapshot: normalized lookup rows and the liquid universe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volcast.functions.numeric import parse_decimal
from volcast.functions.symbols import is_lower_sh_sz, spot_code_symbol

# Name fragments that flag a security as under special treatment or delisting.
FLAGGED_NAME_PARTS = ["ST", "退"]

UNIVERSE_COLUMNS = ["ts_code", "sec_name", "raw_code", "raw_name", "turnover_amount",
                    "liquidity_rank", "universe_date"]


def newest_snapshot(spot: DataFrame) -> DataFrame:
    """Rows of the newest ``snapshot_date`` (a one-row broadcast join)."""
    newest = spot.agg(F.max("snapshot_date").alias("snapshot_date"))
    return spot.join(F.broadcast(newest), "snapshot_date")


def normalize_spot(spot: DataFrame) -> DataFrame:
    """Newest snapshot with canonical symbols and numeric amounts.

    Only lower-case ``sh``/``sz`` codes are kept; flagged names stay, since
    this is the lookup for names and liquidity, not the universe.
    """
    rows = newest_snapshot(spot).where(is_lower_sh_sz(F.col("code")))
    return rows.select(
        spot_code_symbol(F.col("code")).alias("ts_code"),
        F.col("name").alias("sec_name"),
        F.col("code").alias("raw_code"),
        parse_decimal(F.col("amount")).alias("amount"),
        "snapshot_date")


def eligible(spot_rows: DataFrame) -> DataFrame:
    """Codes the universe may hold: sh/sz, not flagged, with a numeric amount."""
    name = F.col("name")
    unflagged = F.lit(True)
    for part in FLAGGED_NAME_PARTS:
        unflagged = unflagged & ~name.contains(part)
    return (spot_rows.withColumn("turnover_amount", parse_decimal(F.col("amount")))
            .where(is_lower_sh_sz(F.col("code")) & unflagged & F.col("turnover_amount").isNotNull()))


def liquid_universe(spot: DataFrame, top_n: int = 150) -> DataFrame:
    """Top ``top_n`` eligible codes of the newest snapshot by traded amount.

    The top-k is a ``TakeOrderedAndProject`` (per-partition heaps, then one
    merge of at most ``top_n`` rows per partition); only the kept rows are
    ranked in a single task.
    """
    rows = eligible(newest_snapshot(spot)).withColumn("ts_code", spot_code_symbol(F.col("code")))
    top = rows.orderBy(F.col("turnover_amount").desc(), F.col("ts_code").asc()).limit(top_n)
    rank = F.row_number().over(Window.orderBy(F.col("turnover_amount").desc(), F.col("ts_code").asc()))
    return top.select(
        "ts_code",
        F.col("name").alias("sec_name"),
        F.col("code").alias("raw_code"),
        F.col("name").alias("raw_name"),
        "turnover_amount",
        rank.cast("int").alias("liquidity_rank"),
        F.col("snapshot_date").alias("universe_date"))
