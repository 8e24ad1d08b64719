SELECT *, least(3, page_count) AS page
FROM (
    SELECT row_number() OVER (ORDER BY line_no) AS position, line_no, customer_id, account_number,
           territory_id, count(*) OVER () AS total_matches,
           (count(*) OVER () + 24) // 25 AS page_count
    FROM src_customer WHERE customer_id::VARCHAR LIKE '%17%' OR account_number LIKE '%17%'
) WHERE (position + 24) // 25 = least(3, page_count)
