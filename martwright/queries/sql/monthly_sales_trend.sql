WITH monthly AS (
    SELECT date_trunc('month', order_date) AS first_day, coalesce(sum(line_total), 0) AS sold
    FROM sales_lines WHERE year(order_date) BETWEEN 2019 AND 2026 GROUP BY ALL
)
SELECT strftime(t.first_day, '%Y-%m') AS year_month, t.sold::DOUBLE AS total_sales,
       m.sold::DOUBLE AS previous_month_sales, y.sold::DOUBLE AS previous_year_sales,
       if(m.sold > 0, 100 * (t.sold - m.sold)::DOUBLE / m.sold, NULL) AS month_change_pct,
       if(y.sold > 0, 100 * (t.sold - y.sold)::DOUBLE / y.sold, NULL) AS year_change_pct
FROM monthly t
LEFT JOIN monthly m ON m.first_day = t.first_day - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.first_day = t.first_day - INTERVAL 1 YEAR
ORDER BY year_month DESC LIMIT 12
