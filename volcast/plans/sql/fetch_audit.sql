SELECT run_date, dataset, count(*) AS requested, count(*) FILTER (WHERE loaded) AS loaded,
       count(*) FILTER (WHERE NOT loaded) AS failed
FROM (
    SELECT DISTINCT r.run_date, r.dataset, r.canonical,
           (r.dataset = 'price_daily' AND EXISTS (SELECT 1 FROM price_bars b WHERE b.ts_code = r.canonical AND b.run_date = r.run_date))
           OR (r.dataset = 'fund_flow' AND EXISTS (SELECT 1 FROM fund_flows f WHERE f.ts_code = r.canonical AND f.run_date = r.run_date)) AS loaded
    FROM (SELECT *, CASE WHEN regexp_full_match(lower(ts_code), '(sh|sz)[0-9]{6}')
                         THEN substr(ts_code, 3, 6) || '.' || upper(substr(ts_code, 1, 2)) ELSE upper(ts_code) END AS canonical
          FROM fetch_requests) r
)
GROUP BY run_date, dataset
