SELECT ['year', 'quarter', 'month', 'day'][depth] AS level,
       [year(order_date)::VARCHAR, year(order_date) || '-Q' || quarter(order_date), year_month,
        order_date::DATE::VARCHAR][depth] AS period,
       year(order_date)::INTEGER AS year,
       if(depth > 1, quarter(order_date), NULL)::INTEGER AS quarter,
       if(depth > 2, month(order_date), NULL)::INTEGER AS month_number,
       if(depth > 3, order_date::DATE, NULL) AS full_date,
       $total(line_total) AS total_sales, $quantity(order_qty) AS total_qty
FROM (SELECT *, unnest([1, 2, 3, 4]) AS depth FROM calendar_facts)
GROUP BY ALL
