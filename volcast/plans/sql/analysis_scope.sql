SELECT 'universe' AS scope, ts_code, trade_date, future_rv_5, regularized_pred FROM standin
