"""Volatility analytics on daily equity panels, built on Spark DataFrames.

The package turns landed market data (a spot snapshot, per-symbol daily bars,
fund flows and bond yields) into a clean panel, a forward realized-volatility
label and 33 features, fits linear, ridge and boosted-tree models, backtests
them in time order and analyses their predictions by stock, basket and tier.

Layout:

* ``sources``   -- reading and cleaning the landed tables, sinks.
* ``functions`` -- column expressions shared by several operators.
* ``operators`` -- DataFrame-to-DataFrame building blocks (windows, as-of
  join, quantile tiers, model fits, basket edits, ...).
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the landing jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
