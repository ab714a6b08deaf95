SELECT feature, CAST(position AS INTEGER) AS position, coverage, coverage >= 0.2 AS kept
FROM (
WITH cov AS (SELECT
    count(ret_1) / count(*) AS ret_1,
    count(ret_5) / count(*) AS ret_5,
    count(ret_20) / count(*) AS ret_20,
    count(volatility_5) / count(*) AS volatility_5,
    count(volatility_20) / count(*) AS volatility_20,
    count(amount_ma_5) / count(*) AS amount_ma_5,
    count(turnover_ma_5) / count(*) AS turnover_ma_5,
    count(range_pct) / count(*) AS range_pct,
    count(gap_pct) / count(*) AS gap_pct,
    count(main_net_inflow) / count(*) AS main_net_inflow,
    count(main_net_inflow_ratio) / count(*) AS main_net_inflow_ratio,
    count(xl_net_inflow) / count(*) AS xl_net_inflow,
    count(l_net_inflow) / count(*) AS l_net_inflow,
    count(m_net_inflow) / count(*) AS m_net_inflow,
    count(s_net_inflow) / count(*) AS s_net_inflow,
    count(main_net_inflow_ma_5) / count(*) AS main_net_inflow_ma_5,
    count(main_net_inflow_ratio_ma_5) / count(*) AS main_net_inflow_ratio_ma_5,
    count(cn_gov_bond_yield_10y) / count(*) AS cn_gov_bond_yield_10y,
    count(us_gov_bond_yield_10y) / count(*) AS us_gov_bond_yield_10y,
    count(cn_us_10y_spread) / count(*) AS cn_us_10y_spread,
    count(cn_gov_bond_yield_10y_chg_5) / count(*) AS cn_gov_bond_yield_10y_chg_5,
    count(us_gov_bond_yield_10y_chg_5) / count(*) AS us_gov_bond_yield_10y_chg_5,
    count(cn_yield_curve_10y_2y_chg_5) / count(*) AS cn_yield_curve_10y_2y_chg_5
    FROM feature_panel)
SELECT 'ret_1' AS feature, 1 AS position, ret_1 AS coverage FROM cov
UNION ALL SELECT 'ret_5' AS feature, 2 AS position, ret_5 AS coverage FROM cov
UNION ALL SELECT 'ret_20' AS feature, 3 AS position, ret_20 AS coverage FROM cov
UNION ALL SELECT 'volatility_5' AS feature, 4 AS position, volatility_5 AS coverage FROM cov
UNION ALL SELECT 'volatility_20' AS feature, 5 AS position, volatility_20 AS coverage FROM cov
UNION ALL SELECT 'amount_ma_5' AS feature, 6 AS position, amount_ma_5 AS coverage FROM cov
UNION ALL SELECT 'turnover_ma_5' AS feature, 7 AS position, turnover_ma_5 AS coverage FROM cov
UNION ALL SELECT 'range_pct' AS feature, 8 AS position, range_pct AS coverage FROM cov
UNION ALL SELECT 'gap_pct' AS feature, 9 AS position, gap_pct AS coverage FROM cov
UNION ALL SELECT 'main_net_inflow' AS feature, 10 AS position, main_net_inflow AS coverage FROM cov
UNION ALL SELECT 'main_net_inflow_ratio' AS feature, 11 AS position, main_net_inflow_ratio AS coverage FROM cov
UNION ALL SELECT 'xl_net_inflow' AS feature, 12 AS position, xl_net_inflow AS coverage FROM cov
UNION ALL SELECT 'l_net_inflow' AS feature, 13 AS position, l_net_inflow AS coverage FROM cov
UNION ALL SELECT 'm_net_inflow' AS feature, 14 AS position, m_net_inflow AS coverage FROM cov
UNION ALL SELECT 's_net_inflow' AS feature, 15 AS position, s_net_inflow AS coverage FROM cov
UNION ALL SELECT 'main_net_inflow_ma_5' AS feature, 16 AS position, main_net_inflow_ma_5 AS coverage FROM cov
UNION ALL SELECT 'main_net_inflow_ratio_ma_5' AS feature, 17 AS position, main_net_inflow_ratio_ma_5 AS coverage FROM cov
UNION ALL SELECT 'cn_gov_bond_yield_10y' AS feature, 18 AS position, cn_gov_bond_yield_10y AS coverage FROM cov
UNION ALL SELECT 'us_gov_bond_yield_10y' AS feature, 19 AS position, us_gov_bond_yield_10y AS coverage FROM cov
UNION ALL SELECT 'cn_us_10y_spread' AS feature, 20 AS position, cn_us_10y_spread AS coverage FROM cov
UNION ALL SELECT 'cn_gov_bond_yield_10y_chg_5' AS feature, 21 AS position, cn_gov_bond_yield_10y_chg_5 AS coverage FROM cov
UNION ALL SELECT 'us_gov_bond_yield_10y_chg_5' AS feature, 22 AS position, us_gov_bond_yield_10y_chg_5 AS coverage FROM cov
UNION ALL SELECT 'cn_yield_curve_10y_2y_chg_5' AS feature, 23 AS position, cn_yield_curve_10y_2y_chg_5 AS coverage FROM cov
)
