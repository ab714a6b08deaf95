SELECT ts_code, trade_date, cn_gov_bond_yield_2y, cn_gov_bond_yield_5y, cn_gov_bond_yield_10y, cn_gov_bond_yield_30y,
       cn_yield_curve_10y_2y, us_gov_bond_yield_2y, us_gov_bond_yield_5y, us_gov_bond_yield_10y, us_gov_bond_yield_30y,
       us_yield_curve_10y_2y, cn_us_10y_spread, cn_us_2y_spread, cn_gov_bond_yield_10y_chg_5,
       us_gov_bond_yield_10y_chg_5, cn_yield_curve_10y_2y_chg_5, us_yield_curve_10y_2y_chg_5
FROM feature_panel
