WITH RECURSIVE anchored AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY link, linked_id) AS anchor
    FROM (UNPIVOT (SELECT customer_id, person_id, store_id FROM customers)
          ON person_id, store_id INTO NAME link VALUE linked_id)
    WHERE linked_id != -1
), edges (here, there) AS (
    SELECT customer_id, anchor FROM anchored UNION SELECT anchor, customer_id FROM anchored
), lowest_seen (customer_id, group_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM customers
    UNION ALL
    SELECT there, min(offered.group_id)
    FROM lowest_seen offered JOIN edges ON here = offered.customer_id
    JOIN recurring.lowest_seen held ON there = held.customer_id
    WHERE offered.group_id < held.group_id
    GROUP BY there
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest_seen
