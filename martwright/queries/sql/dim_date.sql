SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS full_date,
       day(d)::INTEGER AS day_of_month, isodow(d)::INTEGER AS day_of_week, dayname(d) AS day_name,
       week(d)::INTEGER AS week_of_year, month(d)::INTEGER AS month_number,
       monthname(d) AS month_name, quarter(d)::INTEGER AS quarter, year(d)::INTEGER AS year,
       strftime(d, '%Y-%m') AS year_month, year(d) || '-Q' || quarter(d) AS year_quarter,
       isodow(d) > 5 AS is_weekend, isodow(d) <= 5 AS is_weekday,
       EXISTS (FROM headers WHERE order_date::DATE = d::DATE) AS has_orders
FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS calendar (d)
