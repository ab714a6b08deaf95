WITH s AS (SELECT s.*, u.turnover_amount, u.liquidity_rank FROM standin s LEFT JOIN universe u USING (ts_code)
           WHERE s.regularized_pred IS NOT NULL),
ea AS (SELECT list_distinct(quantile_cont(turnover_amount, [1/3, 2/3])) AS e, count(DISTINCT turnover_amount) AS d FROM s),
er AS (SELECT list_distinct(quantile_cont(liquidity_rank, [1/3, 2/3])) AS e, count(DISTINCT liquidity_rank) AS d FROM s),
t AS (
    SELECT ts_code, trade_date,
        CASE WHEN turnover_amount IS NOT NULL AND (SELECT d FROM ea) >= 3
             THEN CAST(1 + len(list_filter((SELECT e FROM ea), lambda x: x < turnover_amount)) AS INTEGER) END AS amount_tier,
        CASE WHEN turnover_amount IS NULL THEN NULL WHEN (SELECT d FROM ea) < 3 THEN 'Not Enough Variation' END AS amount_note,
        CASE WHEN liquidity_rank IS NOT NULL AND (SELECT d FROM er) >= 3
             THEN CAST(1 + len(list_filter((SELECT e FROM er), lambda x: x < liquidity_rank)) AS INTEGER) END AS rank_tier,
        CASE WHEN liquidity_rank IS NULL THEN NULL WHEN (SELECT d FROM er) < 3 THEN 'Not Enough Variation' END AS rank_note
    FROM s)
SELECT ts_code, trade_date, amount_tier, coalesce(amount_note, 'Tier ' || amount_tier) AS amount_label,
       rank_tier, coalesce(rank_note, 'Tier ' || rank_tier) AS rank_label
FROM t
