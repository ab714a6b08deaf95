"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from volcast.plans import baskets, boosted, diagnostics, export, feature_store, fitted, ingest, modeling

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "ingest_price_bars": ingest.ingest_price_bars,
    "ingest_fund_flows": ingest.ingest_fund_flows,
    "ingest_macro_rates": ingest.ingest_macro_rates,
    "normalize_spot_snapshot": ingest.normalize_spot_snapshot,
    "build_liquid_universe": ingest.build_liquid_universe,
    "canonical_symbol_map": ingest.canonical_symbol_map,
    "fetch_audit": ingest.fetch_audit,
    "fetch_failures": ingest.fetch_failures,
    "panel_summary": ingest.panel_summary,
    "approx_symbols_per_date": ingest.approx_symbols_per_date,
    "run_summary": ingest.run_summary,
    "publish_sorted_panel": export.publish_sorted_panel,
    "forecast_volatility": fitted.forecast_volatility,
    "diagnose_fitted_models": fitted.diagnose_fitted_models,
    "compare_fitted_models": fitted.compare_fitted_models,
    "score_baskets": fitted.score_baskets,
    "record_model_runs": fitted.record_model_runs,
    "target_panel": feature_store.target_panel,
    "price_features": feature_store.price_features,
    "flow_features": feature_store.flow_features,
    "macro_features": feature_store.macro_features,
    "feature_panel": feature_store.feature_panel,
    "symbol_recent_rows": feature_store.symbol_recent_rows,
    "most_volatile_liquid": feature_store.most_volatile_liquid,
    "coverage_gate": modeling.coverage_gate,
    "model_dataset": modeling.model_dataset,
    "model_calendar": modeling.model_calendar,
    "holdout_split": modeling.holdout_split,
    "walk_forward_folds": modeling.walk_forward_folds,
    "standardize_features": modeling.standardize_features,
    "ols_holdout": modeling.ols_holdout,
    "ridge_alpha_search": modeling.ridge_alpha_search,
    "ridge_holdout": modeling.ridge_holdout,
    "holdout_metrics": modeling.holdout_metrics,
    "ridge_serving_fit": modeling.ridge_serving_fit,
    "score_new_symbols": modeling.score_new_symbols,
    "walk_forward_ols": modeling.walk_forward_ols,
    "walk_forward_ridge": modeling.walk_forward_ridge,
    "walk_forward_summary": modeling.walk_forward_summary,
    "boosted_param_search": boosted.boosted_param_search,
    "boosted_holdout": boosted.boosted_holdout,
    "boosted_holdout_metrics": boosted.boosted_holdout_metrics,
    "walk_forward_boosted": boosted.walk_forward_boosted,
    "boosted_serving_fit": boosted.boosted_serving_fit,
    "export_feature_panel_csv": export.export_feature_panel_csv,
    "merge_predictions": diagnostics.merge_predictions,
    "regression_metrics": diagnostics.regression_metrics_job,
    "prediction_errors": diagnostics.prediction_errors,
    "fit_summary": diagnostics.fit_summary,
    "error_by_date": diagnostics.error_by_date,
    "error_by_symbol": diagnostics.error_by_symbol,
    "worst_symbols": diagnostics.worst_symbols,
    "calibration_buckets": diagnostics.calibration_buckets,
    "quantile_tiers": diagnostics.quantile_tiers,
    "approx_liquidity_tiers": diagnostics.approx_liquidity_tiers,
    "tier_stability": diagnostics.tier_stability,
    "residual_extremes": diagnostics.residual_extremes,
    "prediction_histogram": diagnostics.prediction_histogram,
    "fit_trendline": diagnostics.fit_trendline,
    "fold_metrics": diagnostics.fold_metrics,
    "compare_models": diagnostics.compare_models,
    "model_decision": diagnostics.model_decision,
    "latest_cross_section": diagnostics.latest_cross_section,
    "market_summary": diagnostics.market_summary,
    "top_risk": diagnostics.top_risk,
    "enrich_predictions": diagnostics.enrich_predictions,
    "screen_thresholds": diagnostics.screen_thresholds,
    "approx_screen_thresholds": diagnostics.approx_screen_thresholds,
    "risk_screen": diagnostics.risk_screen,
    "liquidity_risk_picks": diagnostics.liquidity_risk_picks,
    "signal_explanation": diagnostics.signal_explanation,
    "stock_lookup": diagnostics.stock_lookup,
    "date_window": diagnostics.date_window,
    "sample_rows": diagnostics.sample_rows,
    "basket_members": baskets.basket_members,
    "clean_basket_members": baskets.clean_basket_members,
    "apply_basket_edits": baskets.apply_basket_edits,
    "screen_to_basket": baskets.screen_to_basket,
    "basket_panel": baskets.basket_panel,
    "basket_status": baskets.basket_status,
    "basket_equal_weight": baskets.basket_equal_weight,
    "basket_turnover_weight": baskets.basket_turnover_weight,
    "basket_summary": baskets.basket_summary,
    "analysis_scope": baskets.analysis_scope,
    "unpivot_series": baskets.unpivot_series,
}
