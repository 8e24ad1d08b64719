WITH RECURSIVE turns AS (
    SELECT product_id, 0::BIGINT AS turn, false AS accepted,
           if(line_no IS NULL, NULL, {
               name: name, color: color, standard_cost: standard_cost, list_price: list_price,
               weight: weight, modified_date: $time(modified_date)}) AS state
    FROM first_products FULL JOIN (SELECT DISTINCT product_id FROM product_forms) USING (product_id)
    UNION ALL
    SELECT r.product_id, r.turn,
           CASE action WHEN 'ADD' THEN t.state IS NULL AND r.product_id > 0 AND faults = ''
                       WHEN 'EDIT' THEN t.state IS NOT NULL AND faults = ''
                       WHEN 'DELETE' THEN t.state IS NOT NULL AND NOT is_used
                       ELSE false END AS verdict,
           CASE WHEN NOT verdict THEN t.state
                WHEN action != 'DELETE' THEN {
                    name: coalesce(r.name, t.state.name), color: coalesce(r.color, t.state.color),
                    standard_cost: coalesce(r.standard_cost, t.state.standard_cost),
                    list_price: coalesce(r.list_price, t.state.list_price),
                    weight: coalesce(r.weight, t.state.weight), modified_date: submitted_at}
           END
    FROM turns t JOIN product_forms r ON r.product_id = t.product_id AND r.turn = t.turn + 1
)
SELECT product_id, nullif($trim(state.name), '') AS name, nullif($trim(state.color), '') AS color,
       $amount(state.standard_cost) AS standard_cost, $amount(state.list_price) AS list_price,
       $amount(state.weight) AS weight, state.modified_date AS modified_date, applied_requests
FROM (
    SELECT *, count(*) FILTER (accepted) OVER one AS applied_requests
    FROM turns WINDOW one AS (PARTITION BY product_id)
    QUALIFY turn = max(turn) OVER one
) WHERE state IS NOT NULL
