SELECT ts_code, trade_date, close, rv_20, future_rv_5, volatility_5, main_net_inflow_ma_5, cn_us_10y_spread
FROM feature_panel
