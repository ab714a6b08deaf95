WITH series AS (
    SELECT 'latest_pred' AS series, 30 AS bins, regularized_pred AS v FROM standin
    WHERE trade_date = (SELECT max(trade_date) FROM standin) AND regularized_pred IS NOT NULL
    UNION ALL
    SELECT 'residual', 40, regularized_pred - future_rv_5 FROM standin WHERE regularized_pred IS NOT NULL),
b AS (SELECT series, any_value(bins) AS bins, min(v) AS lo, max(v) AS hi FROM series GROUP BY series),
grid AS (SELECT series, lo, hi, bins, unnest(range(1, bins + 1)) AS bin FROM b),
counts AS (
    SELECT s.series, CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor((s.v - b.lo) / (b.hi - b.lo) * b.bins) AS BIGINT) + 1, b.bins) END AS bin,
           count(*) AS n
    FROM series s JOIN b USING (series) GROUP BY ALL)
SELECT g.series, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * (hi - lo) / bins END AS lower,
       CASE WHEN hi = lo THEN lo WHEN g.bin = bins THEN hi ELSE lo + g.bin * (hi - lo) / bins END AS upper,
       coalesce(c.n, 0) AS count
FROM grid g LEFT JOIN counts c USING (series, bin)
