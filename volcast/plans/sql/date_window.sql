WITH d AS (SELECT DISTINCT trade_date FROM standin ORDER BY trade_date DESC LIMIT 90)
SELECT * FROM standin WHERE trade_date BETWEEN (SELECT min(trade_date) FROM d) AND (SELECT max(trade_date) FROM d)
