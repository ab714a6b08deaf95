WITH clean AS (
    SELECT basket_name, CAST(row_number() OVER (PARTITION BY basket_name ORDER BY min(p)) AS INTEGER) AS position, ts_code
    FROM (SELECT basket_name, unnest(range(1, len(ts_code_list) + 1)) AS p, unnest(ts_code_list) AS ts_code FROM basket_registry)
    WHERE ts_code IN (SELECT ts_code FROM spot_norm)
    GROUP BY basket_name, ts_code), covered AS (SELECT DISTINCT ts_code FROM standin),
bpanel AS (
    SELECT c.basket_name, s.ts_code, s.trade_date, s.future_rv_5, s.regularized_pred, s.boosted_pred, 'Covered' AS source_mode
    FROM clean c JOIN standin s USING (ts_code)
    UNION ALL
    SELECT c.basket_name, f.ts_code, f.trade_date, f.future_rv_5, f.volatility_20, f.volatility_5, 'Live Fetch'
    FROM clean c JOIN feature_panel f USING (ts_code)
    WHERE c.ts_code NOT IN (SELECT ts_code FROM covered)
      AND f.trade_date BETWEEN (SELECT min(trade_date) FROM standin) AND (SELECT max(trade_date) FROM standin)),
w AS (SELECT ts_code, max(amount) AS weight FROM spot_norm GROUP BY ts_code),
r AS (SELECT p.*, coalesce(w.weight, 0) AS w0 FROM bpanel p LEFT JOIN w USING (ts_code)),
d AS (SELECT *, CASE WHEN sum(w0) OVER (PARTITION BY basket_name, trade_date) > 0 THEN w0 ELSE 1.0 END AS wt FROM r)
SELECT basket_name, trade_date,
       CASE WHEN sum(wt) FILTER (WHERE future_rv_5 IS NOT NULL) > 0
            THEN sum(wt * future_rv_5) / sum(wt) FILTER (WHERE future_rv_5 IS NOT NULL) END AS future_rv_5_mean,
       sum(wt * coalesce(regularized_pred, 0)) / sum(wt) AS regularized_pred_mean,
       sum(wt * coalesce(boosted_pred, 0)) / sum(wt) AS boosted_pred_mean,
       count(DISTINCT ts_code) AS stock_count
FROM d GROUP BY basket_name, trade_date
