SELECT run_date, dataset, canonical AS ts_code, regexp_full_match(canonical, '[0-9]{6}\.(SH|SZ)') AS servable,
       count(*) AS request_count, min(requested_at) AS first_requested_at
FROM (SELECT *, CASE WHEN regexp_full_match(lower(ts_code), '(sh|sz)[0-9]{6}')
                     THEN substr(ts_code, 3, 6) || '.' || upper(substr(ts_code, 1, 2)) ELSE upper(ts_code) END AS canonical
      FROM fetch_requests) r
WHERE NOT ((dataset = 'price_daily' AND EXISTS (SELECT 1 FROM price_bars b WHERE b.ts_code = r.canonical AND b.run_date = r.run_date))
        OR (dataset = 'fund_flow' AND EXISTS (SELECT 1 FROM fund_flows f WHERE f.ts_code = r.canonical AND f.run_date = r.run_date)))
GROUP BY run_date, dataset, canonical
