SELECT CAST(row_number() OVER (ORDER BY regularized_pred DESC NULLS LAST, ts_code) AS INTEGER) AS rank, ts_code, regularized_pred
FROM standin WHERE trade_date = (SELECT max(trade_date) FROM standin)
QUALIFY rank <= 20
