-- Shared views of the reference SQL: clean inputs, targets, features and the
-- stand-in prediction panel, stated directly over the landed tables.
bars_newest_run AS (
    SELECT * FROM price_bars
    QUALIFY run_date = max(run_date) OVER (PARTITION BY ts_code)
),
bars_one_per_date AS (
    SELECT * FROM bars_newest_run
    QUALIFY row_number() OVER (
        PARTITION BY ts_code, trade_date
        ORDER BY ingested_at DESC, source_file DESC NULLS LAST, ak_symbol DESC NULLS LAST,
                 open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
                 volume DESC NULLS LAST, amount DESC NULLS LAST, outstanding_share DESC NULLS LAST,
                 turnover DESC NULLS LAST) = 1
),
clean_panel AS (
    SELECT ts_code, trade_date, ak_symbol,
           CASE WHEN NOT isnan(open) THEN open END AS open,
           CASE WHEN NOT isnan(high) THEN high END AS high,
           CASE WHEN NOT isnan(low) THEN low END AS low,
           CASE WHEN NOT isnan(close) AND close > 0 THEN close END AS close,
           CASE WHEN NOT isnan(volume) THEN volume END AS volume,
           CASE WHEN NOT isnan(amount) THEN amount END AS amount,
           CASE WHEN NOT isnan(outstanding_share) THEN outstanding_share END AS outstanding_share,
           CASE WHEN NOT isnan(turnover) THEN turnover END AS turnover,
           run_date
    FROM bars_one_per_date
),
with_ret AS (
    SELECT *,
           close / lag(close) OVER (PARTITION BY ts_code ORDER BY trade_date) - 1 AS ret,
           lag(close) OVER (PARTITION BY ts_code ORDER BY trade_date) AS prev_close,
           close / lag(close, 5) OVER (PARTITION BY ts_code ORDER BY trade_date) - 1 AS ret_5,
           close / lag(close, 20) OVER (PARTITION BY ts_code ORDER BY trade_date) - 1 AS ret_20
    FROM clean_panel
),
with_log AS (
    SELECT *, ln(1 + ret) AS log_ret, ln(1 + ret) * ln(1 + ret) AS sq FROM with_ret
),
targets AS (
    SELECT *,
        CASE WHEN count(sq) OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
             THEN sqrt(avg(sq) OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)) END AS rv_20,
        CASE WHEN count(sq) OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) = 5
             THEN sqrt(avg(sq) OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)) END AS future_rv_5,
        lag(ret) OVER (PARTITION BY ts_code ORDER BY trade_date) AS ret_1,
        CASE WHEN count(sq) OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
             THEN sqrt(avg(sq) OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) END AS volatility_5,
        CASE WHEN count(amount) OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
             THEN avg(amount) OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS amount_ma_5,
        CASE WHEN count(turnover) OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
             THEN avg(turnover) OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS turnover_ma_5,
        (high - low) / close AS range_pct,
        (open - prev_close) / prev_close AS gap_pct
    FROM with_log
),
flows_text AS (
    SELECT ts_code, trade_date, run_date,
           regexp_replace(flow_close, '^\s+|\s+$', '', 'g') AS flow_close,
           regexp_replace(flow_pct_chg, '^\s+|\s+$', '', 'g') AS flow_pct_chg,
           regexp_replace(main_net_inflow, '^\s+|\s+$', '', 'g') AS main_net_inflow,
           regexp_replace(main_net_inflow_ratio, '^\s+|\s+$', '', 'g') AS main_net_inflow_ratio,
           regexp_replace(xl_net_inflow, '^\s+|\s+$', '', 'g') AS xl_net_inflow,
           regexp_replace(xl_net_inflow_ratio, '^\s+|\s+$', '', 'g') AS xl_net_inflow_ratio,
           regexp_replace(l_net_inflow, '^\s+|\s+$', '', 'g') AS l_net_inflow,
           regexp_replace(l_net_inflow_ratio, '^\s+|\s+$', '', 'g') AS l_net_inflow_ratio,
           regexp_replace(m_net_inflow, '^\s+|\s+$', '', 'g') AS m_net_inflow,
           regexp_replace(m_net_inflow_ratio, '^\s+|\s+$', '', 'g') AS m_net_inflow_ratio,
           regexp_replace(s_net_inflow, '^\s+|\s+$', '', 'g') AS s_net_inflow,
           regexp_replace(s_net_inflow_ratio, '^\s+|\s+$', '', 'g') AS s_net_inflow_ratio
    FROM fund_flows
),
flows_num AS (
    SELECT ts_code, trade_date, run_date,
        CASE WHEN regexp_full_match(flow_close, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(flow_close AS DOUBLE) END AS flow_close,
        CASE WHEN regexp_full_match(flow_pct_chg, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(flow_pct_chg AS DOUBLE) END AS flow_pct_chg,
        CASE WHEN regexp_full_match(main_net_inflow, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(main_net_inflow AS DOUBLE) END AS main_net_inflow,
        CASE WHEN regexp_full_match(main_net_inflow_ratio, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(main_net_inflow_ratio AS DOUBLE) END AS main_net_inflow_ratio,
        CASE WHEN regexp_full_match(xl_net_inflow, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(xl_net_inflow AS DOUBLE) END AS xl_net_inflow,
        CASE WHEN regexp_full_match(xl_net_inflow_ratio, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(xl_net_inflow_ratio AS DOUBLE) END AS xl_net_inflow_ratio,
        CASE WHEN regexp_full_match(l_net_inflow, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(l_net_inflow AS DOUBLE) END AS l_net_inflow,
        CASE WHEN regexp_full_match(l_net_inflow_ratio, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(l_net_inflow_ratio AS DOUBLE) END AS l_net_inflow_ratio,
        CASE WHEN regexp_full_match(m_net_inflow, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(m_net_inflow AS DOUBLE) END AS m_net_inflow,
        CASE WHEN regexp_full_match(m_net_inflow_ratio, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(m_net_inflow_ratio AS DOUBLE) END AS m_net_inflow_ratio,
        CASE WHEN regexp_full_match(s_net_inflow, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(s_net_inflow AS DOUBLE) END AS s_net_inflow,
        CASE WHEN regexp_full_match(s_net_inflow_ratio, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(s_net_inflow_ratio AS DOUBLE) END AS s_net_inflow_ratio
    FROM flows_text
),
flows_clean AS (
    SELECT * EXCLUDE (filled) FROM (
        SELECT *,
            (flow_close IS NOT NULL)::INT + (flow_pct_chg IS NOT NULL)::INT + (main_net_inflow IS NOT NULL)::INT
            + (main_net_inflow_ratio IS NOT NULL)::INT + (xl_net_inflow IS NOT NULL)::INT + (xl_net_inflow_ratio IS NOT NULL)::INT
            + (l_net_inflow IS NOT NULL)::INT + (l_net_inflow_ratio IS NOT NULL)::INT + (m_net_inflow IS NOT NULL)::INT
            + (m_net_inflow_ratio IS NOT NULL)::INT + (s_net_inflow IS NOT NULL)::INT + (s_net_inflow_ratio IS NOT NULL)::INT AS filled
        FROM flows_num
        QUALIFY run_date = max(run_date) OVER (PARTITION BY ts_code)
    )
    QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date
        ORDER BY filled DESC, main_net_inflow DESC NULLS LAST, flow_close DESC NULLS LAST, flow_pct_chg DESC NULLS LAST,
                 main_net_inflow_ratio DESC NULLS LAST, xl_net_inflow DESC NULLS LAST, xl_net_inflow_ratio DESC NULLS LAST,
                 l_net_inflow DESC NULLS LAST, l_net_inflow_ratio DESC NULLS LAST, m_net_inflow DESC NULLS LAST,
                 m_net_inflow_ratio DESC NULLS LAST, s_net_inflow DESC NULLS LAST, s_net_inflow_ratio DESC NULLS LAST) = 1
),
macro_clean AS (
    SELECT trade_date,
        CASE WHEN NOT isnan(cn_gov_bond_yield_2y) THEN cn_gov_bond_yield_2y END AS cn_gov_bond_yield_2y,
        CASE WHEN NOT isnan(cn_gov_bond_yield_5y) THEN cn_gov_bond_yield_5y END AS cn_gov_bond_yield_5y,
        CASE WHEN NOT isnan(cn_gov_bond_yield_10y) THEN cn_gov_bond_yield_10y END AS cn_gov_bond_yield_10y,
        CASE WHEN NOT isnan(cn_gov_bond_yield_30y) THEN cn_gov_bond_yield_30y END AS cn_gov_bond_yield_30y,
        CASE WHEN NOT isnan(cn_yield_curve_10y_2y) THEN cn_yield_curve_10y_2y END AS cn_yield_curve_10y_2y,
        CASE WHEN NOT isnan(us_gov_bond_yield_2y) THEN us_gov_bond_yield_2y END AS us_gov_bond_yield_2y,
        CASE WHEN NOT isnan(us_gov_bond_yield_5y) THEN us_gov_bond_yield_5y END AS us_gov_bond_yield_5y,
        CASE WHEN NOT isnan(us_gov_bond_yield_10y) THEN us_gov_bond_yield_10y END AS us_gov_bond_yield_10y,
        CASE WHEN NOT isnan(us_gov_bond_yield_30y) THEN us_gov_bond_yield_30y END AS us_gov_bond_yield_30y,
        CASE WHEN NOT isnan(us_yield_curve_10y_2y) THEN us_yield_curve_10y_2y END AS us_yield_curve_10y_2y
    FROM macro_rates
    QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY loaded_at DESC) = 1
),
macro_rows AS (
    SELECT * FROM macro_clean
    WHERE cn_gov_bond_yield_2y IS NOT NULL OR cn_gov_bond_yield_10y IS NOT NULL
       OR us_gov_bond_yield_2y IS NOT NULL OR us_gov_bond_yield_10y IS NOT NULL
),
macro_feat AS (
    SELECT *,
        cn_gov_bond_yield_10y - us_gov_bond_yield_10y AS cn_us_10y_spread,
        cn_gov_bond_yield_2y - us_gov_bond_yield_2y AS cn_us_2y_spread,
        cn_gov_bond_yield_10y - lag(cn_gov_bond_yield_10y, 5) OVER (ORDER BY trade_date) AS cn_gov_bond_yield_10y_chg_5,
        us_gov_bond_yield_10y - lag(us_gov_bond_yield_10y, 5) OVER (ORDER BY trade_date) AS us_gov_bond_yield_10y_chg_5,
        cn_yield_curve_10y_2y - lag(cn_yield_curve_10y_2y, 5) OVER (ORDER BY trade_date) AS cn_yield_curve_10y_2y_chg_5,
        us_yield_curve_10y_2y - lag(us_yield_curve_10y_2y, 5) OVER (ORDER BY trade_date) AS us_yield_curve_10y_2y_chg_5
    FROM macro_rows
),
with_flows AS (
    SELECT t.*, f.main_net_inflow, f.main_net_inflow_ratio, f.xl_net_inflow, f.l_net_inflow, f.m_net_inflow, f.s_net_inflow
    FROM targets t LEFT JOIN flows_clean f USING (ts_code, trade_date)
),
with_flow_ma AS (
    SELECT *,
        CASE WHEN count(main_net_inflow) OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
             THEN avg(main_net_inflow) OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS main_net_inflow_ma_5,
        CASE WHEN count(main_net_inflow_ratio) OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
             THEN avg(main_net_inflow_ratio) OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS main_net_inflow_ratio_ma_5
    FROM with_flows
),
feature_panel AS (
    SELECT p.*, p.rv_20 AS volatility_20, m.* EXCLUDE (trade_date)
    FROM with_flow_ma p ASOF LEFT JOIN macro_feat m ON p.trade_date >= m.trade_date
),
standin AS (
    SELECT ts_code, trade_date, future_rv_5, volatility_20 AS regularized_pred, volatility_5 AS boosted_pred
    FROM feature_panel
    WHERE future_rv_5 IS NOT NULL
),
spot_newest AS (
    SELECT * FROM spot_quotes WHERE snapshot_date = (SELECT max(snapshot_date) FROM spot_quotes)
),
spot_norm AS (
    SELECT substr(code, 3, 6) || '.' || upper(substr(code, 1, 2)) AS ts_code, name AS sec_name, code AS raw_code,
           CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(amount AS DOUBLE) END AS amount
    FROM spot_newest
    WHERE starts_with(code, 'sh') OR starts_with(code, 'sz')
),
universe AS (
    SELECT ts_code, sec_name, raw_code, sec_name AS raw_name, amount AS turnover_amount,
           CAST(row_number() OVER (ORDER BY amount DESC, ts_code) AS INTEGER) AS liquidity_rank,
           (SELECT max(snapshot_date) FROM spot_quotes) AS universe_date
    FROM spot_norm
    WHERE amount IS NOT NULL AND NOT contains(sec_name, 'ST') AND NOT contains(sec_name, '退')
    QUALIFY row_number() OVER (ORDER BY amount DESC, ts_code) <= 150
)
