SELECT CASE WHEN count(*) >= 2 AND var_pop(future_rv_5) > 0 THEN covar_pop(future_rv_5, regularized_pred) / var_pop(future_rv_5) END AS slope,
       avg(regularized_pred) - (CASE WHEN count(*) >= 2 AND var_pop(future_rv_5) > 0 THEN covar_pop(future_rv_5, regularized_pred) / var_pop(future_rv_5) END) * avg(future_rv_5) AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(future_rv_5) > 0 AND var_pop(regularized_pred) > 0
            THEN covar_pop(future_rv_5, regularized_pred) ** 2 / (var_pop(future_rv_5) * var_pop(regularized_pred)) END AS r2,
       count(*) AS rows
FROM standin WHERE regularized_pred IS NOT NULL
