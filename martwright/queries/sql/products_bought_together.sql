WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS held
    FROM (SELECT DISTINCT sales_order_id, product_id FROM sales_lines)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       a.held AS orders_a, b.held AS orders_b,
       count(*) * (SELECT count(DISTINCT sales_order_id) FROM baskets) / (a.held * b.held) AS lift
FROM baskets a JOIN baskets b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.held, b.held HAVING count(*) >= 5
