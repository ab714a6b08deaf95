WITH r AS (SELECT s.ts_code, s.regularized_pred, coalesce(u.turnover_amount, 0) AS turnover_amount,
                  CAST(coalesce(u.liquidity_rank, 999999) AS INTEGER) AS liquidity_rank
           FROM standin s LEFT JOIN universe u USING (ts_code) WHERE s.trade_date = (SELECT max(trade_date) FROM standin)),
t AS (SELECT quantile_cont(turnover_amount, 0.3) AS f, trunc(quantile_cont(liquidity_rank, 0.7)) AS c FROM r)
SELECT CAST(row_number() OVER (ORDER BY liquidity_rank, regularized_pred DESC NULLS LAST, ts_code) AS INTEGER) AS position,
       ts_code, liquidity_rank, regularized_pred
FROM r, t WHERE turnover_amount >= t.f AND liquidity_rank <= t.c
QUALIFY position <= 20
