SELECT ts_code, trade_date, close, ret, log_ret, rv_20, future_rv_5 FROM targets
