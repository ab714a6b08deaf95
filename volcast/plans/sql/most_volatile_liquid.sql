SELECT CAST(row_number() OVER (ORDER BY l.rv_20 DESC, u.ts_code) AS INTEGER) AS rank, u.ts_code, u.sec_name,
       u.liquidity_rank, l.trade_date, l.rv_20
FROM universe u
JOIN (SELECT ts_code, trade_date, rv_20 FROM targets
      QUALIFY row_number() OVER (PARTITION BY ts_code ORDER BY trade_date DESC) = 1) l USING (ts_code)
WHERE l.rv_20 IS NOT NULL
QUALIFY row_number() OVER (ORDER BY l.rv_20 DESC, u.ts_code) <= 20
