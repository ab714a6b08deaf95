SELECT ts_code, sec_name, raw_code, amount FROM spot_norm
