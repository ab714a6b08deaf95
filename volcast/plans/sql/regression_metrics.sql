SELECT model, count(*) AS rows, avg(abs(pred - future_rv_5)) AS mae, sqrt(avg((pred - future_rv_5) ** 2)) AS rmse,
       CASE WHEN count(*) < 2 THEN NULL WHEN var_pop(future_rv_5) = 0 THEN CASE WHEN sum((pred - future_rv_5) ** 2) = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sum((pred - future_rv_5) ** 2) / (var_pop(future_rv_5) * count(*)) END AS r2
FROM (SELECT 'regularized' AS model, future_rv_5, regularized_pred AS pred FROM standin
      UNION ALL SELECT 'boosted', future_rv_5, boosted_pred FROM standin)
WHERE pred IS NOT NULL AND future_rv_5 IS NOT NULL
GROUP BY model
