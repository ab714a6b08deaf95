SELECT * FROM macro_rows
