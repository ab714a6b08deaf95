SELECT feature, mean, std_pop, CASE WHEN std_pop = 0 THEN 1.0 ELSE std_pop END AS scale FROM (
WITH cov AS (SELECT count(ret_1) / count(*) AS ret_1, count(ret_5) / count(*) AS ret_5, count(ret_20) / count(*) AS ret_20, count(volatility_5) / count(*) AS volatility_5, count(volatility_20) / count(*) AS volatility_20, count(amount_ma_5) / count(*) AS amount_ma_5, count(turnover_ma_5) / count(*) AS turnover_ma_5, count(range_pct) / count(*) AS range_pct, count(gap_pct) / count(*) AS gap_pct, count(main_net_inflow) / count(*) AS main_net_inflow, count(main_net_inflow_ratio) / count(*) AS main_net_inflow_ratio, count(xl_net_inflow) / count(*) AS xl_net_inflow, count(l_net_inflow) / count(*) AS l_net_inflow, count(m_net_inflow) / count(*) AS m_net_inflow, count(s_net_inflow) / count(*) AS s_net_inflow, count(main_net_inflow_ma_5) / count(*) AS main_net_inflow_ma_5, count(main_net_inflow_ratio_ma_5) / count(*) AS main_net_inflow_ratio_ma_5, count(cn_gov_bond_yield_10y) / count(*) AS cn_gov_bond_yield_10y, count(us_gov_bond_yield_10y) / count(*) AS us_gov_bond_yield_10y, count(cn_us_10y_spread) / count(*) AS cn_us_10y_spread, count(cn_gov_bond_yield_10y_chg_5) / count(*) AS cn_gov_bond_yield_10y_chg_5, count(us_gov_bond_yield_10y_chg_5) / count(*) AS us_gov_bond_yield_10y_chg_5, count(cn_yield_curve_10y_2y_chg_5) / count(*) AS cn_yield_curve_10y_2y_chg_5 FROM feature_panel),
train AS (
    SELECT m.* FROM (SELECT fp.*, CAST(cov.ret_1 >= 0.2 AS INTEGER) + CAST(cov.ret_5 >= 0.2 AS INTEGER) + CAST(cov.ret_20 >= 0.2 AS INTEGER) + CAST(cov.volatility_5 >= 0.2 AS INTEGER) + CAST(cov.volatility_20 >= 0.2 AS INTEGER) + CAST(cov.amount_ma_5 >= 0.2 AS INTEGER) + CAST(cov.turnover_ma_5 >= 0.2 AS INTEGER) + CAST(cov.range_pct >= 0.2 AS INTEGER) + CAST(cov.gap_pct >= 0.2 AS INTEGER) + CAST(cov.main_net_inflow >= 0.2 AS INTEGER) + CAST(cov.main_net_inflow_ratio >= 0.2 AS INTEGER) + CAST(cov.xl_net_inflow >= 0.2 AS INTEGER) + CAST(cov.l_net_inflow >= 0.2 AS INTEGER) + CAST(cov.m_net_inflow >= 0.2 AS INTEGER) + CAST(cov.s_net_inflow >= 0.2 AS INTEGER) + CAST(cov.main_net_inflow_ma_5 >= 0.2 AS INTEGER) + CAST(cov.main_net_inflow_ratio_ma_5 >= 0.2 AS INTEGER) + CAST(cov.cn_gov_bond_yield_10y >= 0.2 AS INTEGER) + CAST(cov.us_gov_bond_yield_10y >= 0.2 AS INTEGER) + CAST(cov.cn_us_10y_spread >= 0.2 AS INTEGER) + CAST(cov.cn_gov_bond_yield_10y_chg_5 >= 0.2 AS INTEGER) + CAST(cov.us_gov_bond_yield_10y_chg_5 >= 0.2 AS INTEGER) + CAST(cov.cn_yield_curve_10y_2y_chg_5 >= 0.2 AS INTEGER) AS kept_count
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
        AND (fp.cn_yield_curve_10y_2y_chg_5 IS NOT NULL OR cov.cn_yield_curve_10y_2y_chg_5 < 0.2)) m JOIN (SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date) - 1 AS INTEGER) AS position, count(*) AS rows,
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
        AND (fp.cn_yield_curve_10y_2y_chg_5 IS NOT NULL OR cov.cn_yield_curve_10y_2y_chg_5 < 0.2)) m GROUP BY trade_date) c USING (trade_date)
    WHERE c.position < (c.n * 4) // 5)
SELECT 'ret_1' AS feature, avg(ret_1) AS mean, stddev_pop(ret_1) AS std_pop FROM train HAVING (SELECT ret_1 FROM cov) >= 0.2
UNION ALL SELECT 'ret_5' AS feature, avg(ret_5) AS mean, stddev_pop(ret_5) AS std_pop FROM train HAVING (SELECT ret_5 FROM cov) >= 0.2
UNION ALL SELECT 'ret_20' AS feature, avg(ret_20) AS mean, stddev_pop(ret_20) AS std_pop FROM train HAVING (SELECT ret_20 FROM cov) >= 0.2
UNION ALL SELECT 'volatility_5' AS feature, avg(volatility_5) AS mean, stddev_pop(volatility_5) AS std_pop FROM train HAVING (SELECT volatility_5 FROM cov) >= 0.2
UNION ALL SELECT 'volatility_20' AS feature, avg(volatility_20) AS mean, stddev_pop(volatility_20) AS std_pop FROM train HAVING (SELECT volatility_20 FROM cov) >= 0.2
UNION ALL SELECT 'amount_ma_5' AS feature, avg(amount_ma_5) AS mean, stddev_pop(amount_ma_5) AS std_pop FROM train HAVING (SELECT amount_ma_5 FROM cov) >= 0.2
UNION ALL SELECT 'turnover_ma_5' AS feature, avg(turnover_ma_5) AS mean, stddev_pop(turnover_ma_5) AS std_pop FROM train HAVING (SELECT turnover_ma_5 FROM cov) >= 0.2
UNION ALL SELECT 'range_pct' AS feature, avg(range_pct) AS mean, stddev_pop(range_pct) AS std_pop FROM train HAVING (SELECT range_pct FROM cov) >= 0.2
UNION ALL SELECT 'gap_pct' AS feature, avg(gap_pct) AS mean, stddev_pop(gap_pct) AS std_pop FROM train HAVING (SELECT gap_pct FROM cov) >= 0.2
UNION ALL SELECT 'main_net_inflow' AS feature, avg(main_net_inflow) AS mean, stddev_pop(main_net_inflow) AS std_pop FROM train HAVING (SELECT main_net_inflow FROM cov) >= 0.2
UNION ALL SELECT 'main_net_inflow_ratio' AS feature, avg(main_net_inflow_ratio) AS mean, stddev_pop(main_net_inflow_ratio) AS std_pop FROM train HAVING (SELECT main_net_inflow_ratio FROM cov) >= 0.2
UNION ALL SELECT 'xl_net_inflow' AS feature, avg(xl_net_inflow) AS mean, stddev_pop(xl_net_inflow) AS std_pop FROM train HAVING (SELECT xl_net_inflow FROM cov) >= 0.2
UNION ALL SELECT 'l_net_inflow' AS feature, avg(l_net_inflow) AS mean, stddev_pop(l_net_inflow) AS std_pop FROM train HAVING (SELECT l_net_inflow FROM cov) >= 0.2
UNION ALL SELECT 'm_net_inflow' AS feature, avg(m_net_inflow) AS mean, stddev_pop(m_net_inflow) AS std_pop FROM train HAVING (SELECT m_net_inflow FROM cov) >= 0.2
UNION ALL SELECT 's_net_inflow' AS feature, avg(s_net_inflow) AS mean, stddev_pop(s_net_inflow) AS std_pop FROM train HAVING (SELECT s_net_inflow FROM cov) >= 0.2
UNION ALL SELECT 'main_net_inflow_ma_5' AS feature, avg(main_net_inflow_ma_5) AS mean, stddev_pop(main_net_inflow_ma_5) AS std_pop FROM train HAVING (SELECT main_net_inflow_ma_5 FROM cov) >= 0.2
UNION ALL SELECT 'main_net_inflow_ratio_ma_5' AS feature, avg(main_net_inflow_ratio_ma_5) AS mean, stddev_pop(main_net_inflow_ratio_ma_5) AS std_pop FROM train HAVING (SELECT main_net_inflow_ratio_ma_5 FROM cov) >= 0.2
UNION ALL SELECT 'cn_gov_bond_yield_10y' AS feature, avg(cn_gov_bond_yield_10y) AS mean, stddev_pop(cn_gov_bond_yield_10y) AS std_pop FROM train HAVING (SELECT cn_gov_bond_yield_10y FROM cov) >= 0.2
UNION ALL SELECT 'us_gov_bond_yield_10y' AS feature, avg(us_gov_bond_yield_10y) AS mean, stddev_pop(us_gov_bond_yield_10y) AS std_pop FROM train HAVING (SELECT us_gov_bond_yield_10y FROM cov) >= 0.2
UNION ALL SELECT 'cn_us_10y_spread' AS feature, avg(cn_us_10y_spread) AS mean, stddev_pop(cn_us_10y_spread) AS std_pop FROM train HAVING (SELECT cn_us_10y_spread FROM cov) >= 0.2
UNION ALL SELECT 'cn_gov_bond_yield_10y_chg_5' AS feature, avg(cn_gov_bond_yield_10y_chg_5) AS mean, stddev_pop(cn_gov_bond_yield_10y_chg_5) AS std_pop FROM train HAVING (SELECT cn_gov_bond_yield_10y_chg_5 FROM cov) >= 0.2
UNION ALL SELECT 'us_gov_bond_yield_10y_chg_5' AS feature, avg(us_gov_bond_yield_10y_chg_5) AS mean, stddev_pop(us_gov_bond_yield_10y_chg_5) AS std_pop FROM train HAVING (SELECT us_gov_bond_yield_10y_chg_5 FROM cov) >= 0.2
UNION ALL SELECT 'cn_yield_curve_10y_2y_chg_5' AS feature, avg(cn_yield_curve_10y_2y_chg_5) AS mean, stddev_pop(cn_yield_curve_10y_2y_chg_5) AS std_pop FROM train HAVING (SELECT cn_yield_curve_10y_2y_chg_5 FROM cov) >= 0.2
)
