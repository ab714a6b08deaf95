SELECT ts_code, trade_date, ret_1, ret_5, ret_20, volatility_5, rv_20 AS volatility_20, amount_ma_5, turnover_ma_5,
       range_pct, gap_pct
FROM targets
