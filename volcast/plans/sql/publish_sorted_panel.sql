SELECT row_number() OVER (ORDER BY ts_code, trade_date) AS position, ts_code, trade_date, close, volume, amount, run_date
FROM clean_panel
