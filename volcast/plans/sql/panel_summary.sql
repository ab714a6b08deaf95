SELECT count(*) AS rows, count(DISTINCT ts_code) AS symbols, count(DISTINCT trade_date) AS dates,
       min(trade_date) AS first_date, max(trade_date) AS last_date, count(future_rv_5) AS labelled_rows
FROM targets
