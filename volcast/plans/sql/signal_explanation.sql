WITH med AS (SELECT quantile_cont(regularized_pred, 0.5) AS m FROM standin WHERE trade_date = (SELECT max(trade_date) FROM standin)),
act AS (SELECT ts_code, future_rv_5 AS v, row_number() OVER (PARTITION BY ts_code ORDER BY trade_date DESC) AS k
        FROM standin WHERE future_rv_5 IS NOT NULL),
prd AS (SELECT ts_code, regularized_pred AS v, row_number() OVER (PARTITION BY ts_code ORDER BY trade_date DESC) AS k
        FROM standin WHERE regularized_pred IS NOT NULL),
ta AS (SELECT ts_code, count(*) AS n, max_by(v, -k) - max_by(v, k) FILTER (WHERE k <= 20) AS ch FROM act GROUP BY ts_code),
tp AS (SELECT ts_code, max_by(v, -k) - max_by(v, k) FILTER (WHERE k <= 20) AS ch FROM prd GROUP BY ts_code),
latest AS (SELECT ts_code, trade_date AS latest_date, regularized_pred AS latest_pred FROM standin
           QUALIFY row_number() OVER (PARTITION BY ts_code ORDER BY trade_date DESC) = 1),
x AS (SELECT l.*, CASE WHEN coalesce(ta.n, 0) >= 2 THEN ta.ch ELSE tp.ch END AS trend_change
      FROM latest l LEFT JOIN ta USING (ts_code) LEFT JOIN tp USING (ts_code))
SELECT ts_code, latest_date, latest_pred,
       CASE WHEN latest_pred IS NULL THEN NULL WHEN latest_pred >= (SELECT m FROM med) THEN 'above' ELSE 'below' END AS relative,
       trend_change, CASE WHEN trend_change IS NULL THEN NULL WHEN trend_change >= 0 THEN 'rising' ELSE 'cooling' END AS trend
FROM x
