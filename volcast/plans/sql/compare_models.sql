WITH cal AS (SELECT * FROM (SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date) - 1 AS INTEGER) AS position, count(*) AS rows,
            count(*) OVER () AS n
     FROM (SELECT fp.*, CAST(cov.ret_1 >= 0.2 AS INTEGER) + CAST(cov.ret_5 >= 0.2 AS INTEGER) + CAST(cov.ret_20 >= 0.2 AS INTEGER) + CAST(cov.volatility_5 >= 0.2 AS INTEGER) + CAST(cov.volatility_20 >= 0.2 AS INTEGER) + CAST(cov.amount_ma_5 >= 0.2 AS INTEGER) + CAST(cov.turnover_ma_5 >= 0.2 AS INTEGER) + CAST(cov.range_pct >= 0.2 AS INTEGER) + CAST(cov.gap_pct >= 0.2 AS INTEGER) + CAST(cov.main_net_inflow >= 0.2 AS INTEGER) + CAST(cov.main_net_inflow_ratio >= 0.2 AS INTEGER) + CAST(cov.xl_net_inflow >= 0.2 AS INTEGER) + CAST(cov.l_net_inflow >= 0.2 AS INTEGER) + CAST(cov.m_net_inflow >= 0.2 AS INTEGER) + CAST(cov.s_net_inflow >= 0.2 AS INTEGER) + CAST(cov.main_net_inflow_ma_5 >= 0.2 AS INTEGER) + CAST(cov.main_net_inflow_ratio_ma_5 >= 0.2 AS INTEGER) + CAST(cov.cn_gov_bond_yield_10y >= 0.2 AS INTEGER) + CAST(cov.us_gov_bond_yield_10y >= 0.2 AS INTEGER) + CAST(cov.cn_us_10y_spread >= 0.2 AS INTEGER) + CAST(cov.cn_gov_bond_yield_10y_chg_5 >= 0.2 AS INTEGER) + CAST(cov.us_gov_bond_yield_10y_chg_5 >= 0.2 AS INTEGER) + CAST(cov.cn_yield_curve_10y_2y_chg_5 >= 0.2 AS INTEGER) AS kept_count
      FROM feature_panel fp, (SELECT count(ret_1) / count(*) AS ret_1, count(ret_5) / count(*) AS ret_5, count(ret_20) / count(*) AS ret_20, count(volatility_5) / count(*) AS volatility_5, count(volatility_20) / count(*) AS volatility_20, count(amount_ma_5) / count(*) AS amount_ma_5, count(turnover_ma_5) / count(*) AS turnover_ma_5, count(range_pct) / count(*) AS range_pct, count(gap_pct) / count(*) AS gap_pct, count(main_net_inflow) / count(*) AS main_net_inflow, count(main_net_inflow_ratio) / count(*) AS main_net_inflow_ratio, count(xl_net_inflow) / count(*) AS xl_net_inflow, count(l_net_inflow) / count(*) AS l_net_inflow, count(m_net_inflow) / count(*) AS m_net_inflow, count(s_net_inflow) / count(*) AS s_net_inflow, count(main_net_inflow_ma_5) / count(*) AS main_net_inflow_ma_5, count(main_net_inflow_ratio_ma_5) / count(*) AS main_net_inflow_ratio_ma_5, count(cn_gov_bond_yield_10y) / count(*) AS cn_gov_bond_yield_10y, count(us_gov_bond_yield_10y) / count(*) AS us_gov_bond_yield_10y, count(cn_us_10y_spread) / count(*) AS cn_us_10y_spread, count(cn_gov_bond_yield_10y_chg_5) / count(*) AS cn_gov_bond_yield_10y_chg_5, count(us_gov_bond_yield_10y_chg_5) / count(*) AS us_gov_bond_yield_10y_chg_5, count(cn_yield_curve_10y_2y_chg_5) / count(*) AS cn_yield_curve_10y_2y_chg_5 FROM feature_panel) cov
      WHERE fp.future_rv_5 IS NOT NULL
        AND (fp.ret_1 IS NOT NULL OR cov.ret_1 < 0.2)
        AND (fp.ret_5 IS NOT NULL OR cov.ret_5 < 0.2)
        AND (fp.ret_20 IS NOT NULL OR cov.ret_20 < 0.2)
        AND (fp.volatility_5 IS NOT NULL OR cov.volatility_5 < 0.2)
        AND (fp.volatility_20 IS NOT NULL OR cov.volatility_20 < 0.2)
        AND (fp.amount_ma_5 IS NOT NULL OR cov.amount_ma_5 < 0.2)
        AND (fp.turnover_ma_5 IS NOT NULL OR cov.turnover_ma_5 < 0.2)
        AND (fp.range_pct IS NOT NULL OR cov.range_pct < 0.2)
        AND (fp.gap_pct IS NOT NULL OR cov.gap_pct < 0.2)
        AND (fp.main_net_inflow IS NOT NULL OR cov.main_net_inflow < 0.2)
        AND (fp.main_net_inflow_ratio IS NOT NULL OR cov.main_net_inflow_ratio < 0.2)
        AND (fp.xl_net_inflow IS NOT NULL OR cov.xl_net_inflow < 0.2)
        AND (fp.l_net_inflow IS NOT NULL OR cov.l_net_inflow < 0.2)
        AND (fp.m_net_inflow IS NOT NULL OR cov.m_net_inflow < 0.2)
        AND (fp.s_net_inflow IS NOT NULL OR cov.s_net_inflow < 0.2)
        AND (fp.main_net_inflow_ma_5 IS NOT NULL OR cov.main_net_inflow_ma_5 < 0.2)
        AND (fp.main_net_inflow_ratio_ma_5 IS NOT NULL OR cov.main_net_inflow_ratio_ma_5 < 0.2)
        AND (fp.cn_gov_bond_yield_10y IS NOT NULL OR cov.cn_gov_bond_yield_10y < 0.2)
        AND (fp.us_gov_bond_yield_10y IS NOT NULL OR cov.us_gov_bond_yield_10y < 0.2)
        AND (fp.cn_us_10y_spread IS NOT NULL OR cov.cn_us_10y_spread < 0.2)
        AND (fp.cn_gov_bond_yield_10y_chg_5 IS NOT NULL OR cov.cn_gov_bond_yield_10y_chg_5 < 0.2)
        AND (fp.us_gov_bond_yield_10y_chg_5 IS NOT NULL OR cov.us_gov_bond_yield_10y_chg_5 < 0.2)
        AND (fp.cn_yield_curve_10y_2y_chg_5 IS NOT NULL OR cov.cn_yield_curve_10y_2y_chg_5 < 0.2)) m GROUP BY trade_date) c),
folds AS (SELECT CAST((s - 60) // 10 + 1 AS INTEGER) AS fold_id, s FROM (SELECT unnest(range(60, (SELECT max(n) FROM cal) - 10 + 1, 10)) AS s)),
fold_rows AS (
    SELECT f.fold_id, m.* FROM folds f JOIN cal c ON c.position BETWEEN f.s AND f.s + 9
    JOIN (SELECT fp.*, CAST(cov.ret_1 >= 0.2 AS INTEGER) + CAST(cov.ret_5 >= 0.2 AS INTEGER) + CAST(cov.ret_20 >= 0.2 AS INTEGER) + CAST(cov.volatility_5 >= 0.2 AS INTEGER) + CAST(cov.volatility_20 >= 0.2 AS INTEGER) + CAST(cov.amount_ma_5 >= 0.2 AS INTEGER) + CAST(cov.turnover_ma_5 >= 0.2 AS INTEGER) + CAST(cov.range_pct >= 0.2 AS INTEGER) + CAST(cov.gap_pct >= 0.2 AS INTEGER) + CAST(cov.main_net_inflow >= 0.2 AS INTEGER) + CAST(cov.main_net_inflow_ratio >= 0.2 AS INTEGER) + CAST(cov.xl_net_inflow >= 0.2 AS INTEGER) + CAST(cov.l_net_inflow >= 0.2 AS INTEGER) + CAST(cov.m_net_inflow >= 0.2 AS INTEGER) + CAST(cov.s_net_inflow >= 0.2 AS INTEGER) + CAST(cov.main_net_inflow_ma_5 >= 0.2 AS INTEGER) + CAST(cov.main_net_inflow_ratio_ma_5 >= 0.2 AS INTEGER) + CAST(cov.cn_gov_bond_yield_10y >= 0.2 AS INTEGER) + CAST(cov.us_gov_bond_yield_10y >= 0.2 AS INTEGER) + CAST(cov.cn_us_10y_spread >= 0.2 AS INTEGER) + CAST(cov.cn_gov_bond_yield_10y_chg_5 >= 0.2 AS INTEGER) + CAST(cov.us_gov_bond_yield_10y_chg_5 >= 0.2 AS INTEGER) + CAST(cov.cn_yield_curve_10y_2y_chg_5 >= 0.2 AS INTEGER) AS kept_count
      FROM feature_panel fp, (SELECT count(ret_1) / count(*) AS ret_1, count(ret_5) / count(*) AS ret_5, count(ret_20) / count(*) AS ret_20, count(volatility_5) / count(*) AS volatility_5, count(volatility_20) / count(*) AS volatility_20, count(amount_ma_5) / count(*) AS amount_ma_5, count(turnover_ma_5) / count(*) AS turnover_ma_5, count(range_pct) / count(*) AS range_pct, count(gap_pct) / count(*) AS gap_pct, count(main_net_inflow) / count(*) AS main_net_inflow, count(main_net_inflow_ratio) / count(*) AS main_net_inflow_ratio, count(xl_net_inflow) / count(*) AS xl_net_inflow, count(l_net_inflow) / count(*) AS l_net_inflow, count(m_net_inflow) / count(*) AS m_net_inflow, count(s_net_inflow) / count(*) AS s_net_inflow, count(main_net_inflow_ma_5) / count(*) AS main_net_inflow_ma_5, count(main_net_inflow_ratio_ma_5) / count(*) AS main_net_inflow_ratio_ma_5, count(cn_gov_bond_yield_10y) / count(*) AS cn_gov_bond_yield_10y, count(us_gov_bond_yield_10y) / count(*) AS us_gov_bond_yield_10y, count(cn_us_10y_spread) / count(*) AS cn_us_10y_spread, count(cn_gov_bond_yield_10y_chg_5) / count(*) AS cn_gov_bond_yield_10y_chg_5, count(us_gov_bond_yield_10y_chg_5) / count(*) AS us_gov_bond_yield_10y_chg_5, count(cn_yield_curve_10y_2y_chg_5) / count(*) AS cn_yield_curve_10y_2y_chg_5 FROM feature_panel) cov
      WHERE fp.future_rv_5 IS NOT NULL
        AND (fp.ret_1 IS NOT NULL OR cov.ret_1 < 0.2)
        AND (fp.ret_5 IS NOT NULL OR cov.ret_5 < 0.2)
        AND (fp.ret_20 IS NOT NULL OR cov.ret_20 < 0.2)
        AND (fp.volatility_5 IS NOT NULL OR cov.volatility_5 < 0.2)
        AND (fp.volatility_20 IS NOT NULL OR cov.volatility_20 < 0.2)
        AND (fp.amount_ma_5 IS NOT NULL OR cov.amount_ma_5 < 0.2)
        AND (fp.turnover_ma_5 IS NOT NULL OR cov.turnover_ma_5 < 0.2)
        AND (fp.range_pct IS NOT NULL OR cov.range_pct < 0.2)
        AND (fp.gap_pct IS NOT NULL OR cov.gap_pct < 0.2)
        AND (fp.main_net_inflow IS NOT NULL OR cov.main_net_inflow < 0.2)
        AND (fp.main_net_inflow_ratio IS NOT NULL OR cov.main_net_inflow_ratio < 0.2)
        AND (fp.xl_net_inflow IS NOT NULL OR cov.xl_net_inflow < 0.2)
        AND (fp.l_net_inflow IS NOT NULL OR cov.l_net_inflow < 0.2)
        AND (fp.m_net_inflow IS NOT NULL OR cov.m_net_inflow < 0.2)
        AND (fp.s_net_inflow IS NOT NULL OR cov.s_net_inflow < 0.2)
        AND (fp.main_net_inflow_ma_5 IS NOT NULL OR cov.main_net_inflow_ma_5 < 0.2)
        AND (fp.main_net_inflow_ratio_ma_5 IS NOT NULL OR cov.main_net_inflow_ratio_ma_5 < 0.2)
        AND (fp.cn_gov_bond_yield_10y IS NOT NULL OR cov.cn_gov_bond_yield_10y < 0.2)
        AND (fp.us_gov_bond_yield_10y IS NOT NULL OR cov.us_gov_bond_yield_10y < 0.2)
        AND (fp.cn_us_10y_spread IS NOT NULL OR cov.cn_us_10y_spread < 0.2)
        AND (fp.cn_gov_bond_yield_10y_chg_5 IS NOT NULL OR cov.cn_gov_bond_yield_10y_chg_5 < 0.2)
        AND (fp.us_gov_bond_yield_10y_chg_5 IS NOT NULL OR cov.us_gov_bond_yield_10y_chg_5 < 0.2)
        AND (fp.cn_yield_curve_10y_2y_chg_5 IS NOT NULL OR cov.cn_yield_curve_10y_2y_chg_5 < 0.2)) m ON m.trade_date = c.trade_date),
hold AS (SELECT m.* FROM (SELECT fp.*, CAST(cov.ret_1 >= 0.2 AS INTEGER) + CAST(cov.ret_5 >= 0.2 AS INTEGER) + CAST(cov.ret_20 >= 0.2 AS INTEGER) + CAST(cov.volatility_5 >= 0.2 AS INTEGER) + CAST(cov.volatility_20 >= 0.2 AS INTEGER) + CAST(cov.amount_ma_5 >= 0.2 AS INTEGER) + CAST(cov.turnover_ma_5 >= 0.2 AS INTEGER) + CAST(cov.range_pct >= 0.2 AS INTEGER) + CAST(cov.gap_pct >= 0.2 AS INTEGER) + CAST(cov.main_net_inflow >= 0.2 AS INTEGER) + CAST(cov.main_net_inflow_ratio >= 0.2 AS INTEGER) + CAST(cov.xl_net_inflow >= 0.2 AS INTEGER) + CAST(cov.l_net_inflow >= 0.2 AS INTEGER) + CAST(cov.m_net_inflow >= 0.2 AS INTEGER) + CAST(cov.s_net_inflow >= 0.2 AS INTEGER) + CAST(cov.main_net_inflow_ma_5 >= 0.2 AS INTEGER) + CAST(cov.main_net_inflow_ratio_ma_5 >= 0.2 AS INTEGER) + CAST(cov.cn_gov_bond_yield_10y >= 0.2 AS INTEGER) + CAST(cov.us_gov_bond_yield_10y >= 0.2 AS INTEGER) + CAST(cov.cn_us_10y_spread >= 0.2 AS INTEGER) + CAST(cov.cn_gov_bond_yield_10y_chg_5 >= 0.2 AS INTEGER) + CAST(cov.us_gov_bond_yield_10y_chg_5 >= 0.2 AS INTEGER) + CAST(cov.cn_yield_curve_10y_2y_chg_5 >= 0.2 AS INTEGER) AS kept_count
      FROM feature_panel fp, (SELECT count(ret_1) / count(*) AS ret_1, count(ret_5) / count(*) AS ret_5, count(ret_20) / count(*) AS ret_20, count(volatility_5) / count(*) AS volatility_5, count(volatility_20) / count(*) AS volatility_20, count(amount_ma_5) / count(*) AS amount_ma_5, count(turnover_ma_5) / count(*) AS turnover_ma_5, count(range_pct) / count(*) AS range_pct, count(gap_pct) / count(*) AS gap_pct, count(main_net_inflow) / count(*) AS main_net_inflow, count(main_net_inflow_ratio) / count(*) AS main_net_inflow_ratio, count(xl_net_inflow) / count(*) AS xl_net_inflow, count(l_net_inflow) / count(*) AS l_net_inflow, count(m_net_inflow) / count(*) AS m_net_inflow, count(s_net_inflow) / count(*) AS s_net_inflow, count(main_net_inflow_ma_5) / count(*) AS main_net_inflow_ma_5, count(main_net_inflow_ratio_ma_5) / count(*) AS main_net_inflow_ratio_ma_5, count(cn_gov_bond_yield_10y) / count(*) AS cn_gov_bond_yield_10y, count(us_gov_bond_yield_10y) / count(*) AS us_gov_bond_yield_10y, count(cn_us_10y_spread) / count(*) AS cn_us_10y_spread, count(cn_gov_bond_yield_10y_chg_5) / count(*) AS cn_gov_bond_yield_10y_chg_5, count(us_gov_bond_yield_10y_chg_5) / count(*) AS us_gov_bond_yield_10y_chg_5, count(cn_yield_curve_10y_2y_chg_5) / count(*) AS cn_yield_curve_10y_2y_chg_5 FROM feature_panel) cov
      WHERE fp.future_rv_5 IS NOT NULL
        AND (fp.ret_1 IS NOT NULL OR cov.ret_1 < 0.2)
        AND (fp.ret_5 IS NOT NULL OR cov.ret_5 < 0.2)
        AND (fp.ret_20 IS NOT NULL OR cov.ret_20 < 0.2)
        AND (fp.volatility_5 IS NOT NULL OR cov.volatility_5 < 0.2)
        AND (fp.volatility_20 IS NOT NULL OR cov.volatility_20 < 0.2)
        AND (fp.amount_ma_5 IS NOT NULL OR cov.amount_ma_5 < 0.2)
        AND (fp.turnover_ma_5 IS NOT NULL OR cov.turnover_ma_5 < 0.2)
        AND (fp.range_pct IS NOT NULL OR cov.range_pct < 0.2)
        AND (fp.gap_pct IS NOT NULL OR cov.gap_pct < 0.2)
        AND (fp.main_net_inflow IS NOT NULL OR cov.main_net_inflow < 0.2)
        AND (fp.main_net_inflow_ratio IS NOT NULL OR cov.main_net_inflow_ratio < 0.2)
        AND (fp.xl_net_inflow IS NOT NULL OR cov.xl_net_inflow < 0.2)
        AND (fp.l_net_inflow IS NOT NULL OR cov.l_net_inflow < 0.2)
        AND (fp.m_net_inflow IS NOT NULL OR cov.m_net_inflow < 0.2)
        AND (fp.s_net_inflow IS NOT NULL OR cov.s_net_inflow < 0.2)
        AND (fp.main_net_inflow_ma_5 IS NOT NULL OR cov.main_net_inflow_ma_5 < 0.2)
        AND (fp.main_net_inflow_ratio_ma_5 IS NOT NULL OR cov.main_net_inflow_ratio_ma_5 < 0.2)
        AND (fp.cn_gov_bond_yield_10y IS NOT NULL OR cov.cn_gov_bond_yield_10y < 0.2)
        AND (fp.us_gov_bond_yield_10y IS NOT NULL OR cov.us_gov_bond_yield_10y < 0.2)
        AND (fp.cn_us_10y_spread IS NOT NULL OR cov.cn_us_10y_spread < 0.2)
        AND (fp.cn_gov_bond_yield_10y_chg_5 IS NOT NULL OR cov.cn_gov_bond_yield_10y_chg_5 < 0.2)
        AND (fp.us_gov_bond_yield_10y_chg_5 IS NOT NULL OR cov.us_gov_bond_yield_10y_chg_5 < 0.2)
        AND (fp.cn_yield_curve_10y_2y_chg_5 IS NOT NULL OR cov.cn_yield_curve_10y_2y_chg_5 < 0.2)) m JOIN cal c USING (trade_date) WHERE c.position >= (c.n * 4) // 5),
views AS (SELECT 'holdout' AS view, * FROM hold UNION ALL SELECT 'walk_forward', * EXCLUDE (fold_id) FROM fold_rows),
long AS (SELECT view, 'baseline' AS model, future_rv_5, volatility_20 AS pred FROM views
         UNION ALL SELECT view, 'regularized', future_rv_5, (volatility_5 + volatility_20) / 2 FROM views
         UNION ALL SELECT view, 'boosted', future_rv_5, volatility_5 FROM views),
met AS (SELECT view, model, count(*) AS rows, avg(abs(pred - future_rv_5)) AS mae, sqrt(avg((pred - future_rv_5) ** 2)) AS rmse,
           CASE WHEN count(*) < 2 THEN NULL WHEN var_pop(future_rv_5) = 0 THEN CASE WHEN sum((pred - future_rv_5) ** 2) = 0 THEN 1.0 ELSE 0.0 END
                ELSE 1 - sum((pred - future_rv_5) ** 2) / (var_pop(future_rv_5) * count(*)) END AS r2 FROM long WHERE pred IS NOT NULL AND future_rv_5 IS NOT NULL GROUP BY view, model),
lm AS (SELECT view, model, 'mae' AS metric, mae AS value FROM met UNION ALL SELECT view, model, 'rmse', rmse FROM met
       UNION ALL SELECT view, model, 'r2', r2 FROM met),
wide AS (SELECT view, metric, max(value) FILTER (WHERE model = 'baseline') AS baseline,
                max(value) FILTER (WHERE model = 'regularized') AS regularized,
                max(value) FILTER (WHERE model = 'boosted') AS boosted FROM lm GROUP BY view, metric)
SELECT view, metric, baseline, regularized, boosted,
       CASE WHEN view = 'holdout' THEN boosted - baseline END AS boosted_minus_baseline,
       CASE WHEN view = 'holdout' THEN regularized - baseline END AS regularized_minus_baseline,
       boosted - regularized AS boosted_minus_regularized
FROM wide
