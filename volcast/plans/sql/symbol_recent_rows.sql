SELECT ts_code, trade_date, recency, close, rv_20, future_rv_5 FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY ts_code ORDER BY trade_date DESC) AS INTEGER) AS recency FROM targets
) WHERE recency <= 20
