SELECT CAST(row_number() OVER (ORDER BY regularized_mae DESC, ts_code) AS INTEGER) AS rank, ts_code, regularized_mae, rows
FROM (SELECT ts_code, count(regularized_pred) AS rows, avg(abs(regularized_pred - future_rv_5)) AS regularized_mae
      FROM standin GROUP BY ts_code HAVING count(regularized_pred) > 0)
QUALIFY rank <= 20
