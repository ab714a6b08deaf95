SELECT basket_name, CAST(p AS INTEGER) AS position, ts_code, updated_at FROM (
    SELECT basket_name, updated_at, unnest(range(1, len(ts_code_list) + 1)) AS p, unnest(ts_code_list) AS ts_code
    FROM basket_registry WHERE len(ts_code_list) > 0
    UNION ALL
    SELECT basket_name, updated_at, NULL, NULL FROM basket_registry WHERE len(ts_code_list) = 0
)
