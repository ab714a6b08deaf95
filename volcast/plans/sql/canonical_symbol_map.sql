SELECT raw, canonical,
       CASE WHEN regexp_full_match(canonical, '[0-9]{6}\.(SH|SZ)') THEN lower(substr(canonical, 8, 2)) || substr(canonical, 1, 6) END AS vendor_symbol,
       regexp_full_match(canonical, '[0-9]{6}\.(SH|SZ)') AS servable
FROM (
    SELECT raw,
           CASE WHEN regexp_full_match(lower(raw), '(sh|sz)[0-9]{6}') THEN substr(raw, 3, 6) || '.' || upper(substr(raw, 1, 2))
                ELSE upper(raw) END AS canonical
    FROM (SELECT code AS raw FROM spot_quotes
          UNION SELECT ts_code FROM fetch_requests
          UNION SELECT unnest(ts_code_list) FROM basket_registry) r
    WHERE raw IS NOT NULL
)
