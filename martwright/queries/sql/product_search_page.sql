SELECT *, least(2, page_count) AS page
FROM (
    SELECT row_number() OVER (ORDER BY line_no) AS position, line_no, product_id, name, color,
           list_price, count(*) OVER () AS total_matches, (count(*) OVER () + 24) // 25 AS page_count
    FROM src_product WHERE name ILIKE '%black%' OR color ILIKE '%black%'
) WHERE (position + 24) // 25 = least(2, page_count)
