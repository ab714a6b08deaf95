WITH c AS (SELECT DISTINCT ts_code FROM standin),
r AS (SELECT n.ts_code, n.sec_name, n.amount, u.liquidity_rank, u.universe_date, c.ts_code IS NOT NULL AS is_model_covered
      FROM spot_norm n LEFT JOIN universe u USING (ts_code) LEFT JOIN c USING (ts_code))
SELECT *, CASE WHEN is_model_covered THEN 'Covered' ELSE 'Live Fetch' END AS coverage_status,
       ts_code || ' | ' || sec_name || ' | ' || CASE WHEN is_model_covered THEN 'Covered' ELSE 'Live Fetch' END AS stock_label,
       CAST(row_number() OVER (ORDER BY is_model_covered DESC, amount DESC NULLS LAST, ts_code) AS INTEGER) AS order_no
FROM r
