SELECT ts_code, trade_date, future_rv_5, regularized_pred, boosted_pred FROM standin
