SELECT ts_code, trade_date, regularized_pred - future_rv_5 AS regularized_residual,
       abs(regularized_pred - future_rv_5) AS regularized_abs_error, boosted_pred - future_rv_5 AS boosted_residual,
       abs(boosted_pred - future_rv_5) AS boosted_abs_error, boosted_pred - regularized_pred AS model_gap
FROM standin
