SELECT order_date::DATE AS order_day, territory_id, count(*) AS order_count,
       count(*) FILTER (online_order_flag = 1) AS online_orders, $total(total_due) AS total_due
FROM headers WHERE order_date IS NOT NULL GROUP BY ALL
