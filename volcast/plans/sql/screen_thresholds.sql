WITH r AS (SELECT s.ts_code, s.regularized_pred, coalesce(u.turnover_amount, 0) AS amount, coalesce(u.liquidity_rank, 999999) AS rnk
           FROM standin s LEFT JOIN universe u USING (ts_code) WHERE s.trade_date = (SELECT max(trade_date) FROM standin))
SELECT min(amount) AS min_amount, max(amount) AS max_amount, quantile_cont(amount, 0.3) AS amount_floor,
       CAST(min(rnk) AS INTEGER) AS min_rank, CAST(max(rnk) AS INTEGER) AS max_rank,
       CAST(trunc(quantile_cont(rnk, 0.7)) AS INTEGER) AS rank_cap
FROM r
