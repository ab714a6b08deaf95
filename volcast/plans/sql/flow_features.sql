SELECT ts_code, trade_date, main_net_inflow, main_net_inflow_ratio, xl_net_inflow, l_net_inflow, m_net_inflow,
       s_net_inflow, main_net_inflow_ma_5, main_net_inflow_ratio_ma_5
FROM with_flow_ma
