WITH clean AS (
    SELECT basket_name, CAST(row_number() OVER (PARTITION BY basket_name ORDER BY min(p)) AS INTEGER) AS position, ts_code
    FROM (SELECT basket_name, unnest(range(1, len(ts_code_list) + 1)) AS p, unnest(ts_code_list) AS ts_code FROM basket_registry)
    WHERE ts_code IN (SELECT ts_code FROM spot_norm)
    GROUP BY basket_name, ts_code)
SELECT * FROM clean
