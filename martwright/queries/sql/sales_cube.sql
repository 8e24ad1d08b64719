SELECT grouping(year, color, territory_id, online_order_flag)::INTEGER AS summed_away,
       year, color, territory_id, online_order_flag, $total(line_total) AS total_sales,
       $quantity(order_qty) AS total_qty, count(DISTINCT sales_order_id) AS order_count
FROM (SELECT *, year(order_date)::INTEGER AS year FROM calendar_facts)
GROUP BY CUBE (year, color, territory_id, online_order_flag) HAVING count(*) > 0
