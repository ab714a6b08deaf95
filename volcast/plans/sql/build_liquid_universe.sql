SELECT * FROM universe
