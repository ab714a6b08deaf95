SELECT s.ts_code, s.trade_date, s.future_rv_5, s.regularized_pred, u.sec_name, u.turnover_amount, u.liquidity_rank
FROM standin s LEFT JOIN universe u USING (ts_code) WHERE s.regularized_pred IS NOT NULL
