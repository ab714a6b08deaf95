"""Returns, trailing realized volatility and the forward volatility label.

Windows are partitioned by symbol and ordered by trade date.  After the
clean-panel step a symbol has at most one row per trading day, so a window
group is bounded by the length of the trading calendar (about 250 rows a
year), not by the volume of landed data; a hot symbol does not grow its
group by being fetched more often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volcast.functions.windows import full_rms, ratio_change, symbol_window

TARGET_COLUMNS = ["ret", "log_ret", "rv_20", "future_rv_5"]


def add_targets(panel: DataFrame, vol_window: int = 20, target_window: int = 5) -> DataFrame:
    """Add ``ret``, ``log_ret``, ``rv_20`` and ``future_rv_5``.

    ``rv_20`` is the root mean square of the ``vol_window`` log returns
    ending today; ``future_rv_5`` the same over the ``target_window`` rows
    after today, so today is excluded and a symbol's last rows have no label.
    Both keep their names whatever windows are chosen.
    """
    if vol_window < 1 or target_window < 1:
        raise ValueError("windows must be at least one row")
    w = symbol_window()
    with_ret = panel.withColumn("ret", ratio_change(F.col("close"), w, 1))
    with_log = with_ret.withColumn("log_ret", F.log1p(F.col("ret")))
    r = F.col("log_ret")
    return (with_log
            .withColumn("rv_20", full_rms(r, w, -(vol_window - 1), 0))
            .withColumn("future_rv_5", full_rms(r, w, 1, target_window)))
