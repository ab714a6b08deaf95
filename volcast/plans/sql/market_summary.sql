SELECT max(trade_date) AS trade_date, count(DISTINCT ts_code) AS symbols, avg(regularized_pred) AS mean_pred,
       quantile_cont(regularized_pred, 0.5) AS median_pred
FROM standin WHERE trade_date = (SELECT max(trade_date) FROM standin)
