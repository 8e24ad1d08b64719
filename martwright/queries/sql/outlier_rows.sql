SELECT * FROM outliers
