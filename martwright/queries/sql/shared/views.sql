/* Views that the other files select from. Each may use those above it. */

-- first_products: the earliest raw row of each product
SELECT * FROM src_product WHERE product_id IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY product_id)

-- first_customers: the earliest raw row of each customer
SELECT * FROM src_customer WHERE customer_id IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY customer_id)

-- products: cleaned products
SELECT * REPLACE (
    $trim(name) AS name, $trim(product_number) AS product_number, $color(color) AS color,
    $amount(standard_cost) AS standard_cost, $amount(list_price) AS list_price,
    $trim(size) AS size, $trim(size_unit_measure_code) AS size_unit_measure_code,
    $trim(weight_unit_measure_code) AS weight_unit_measure_code, $amount(weight) AS weight,
    $trim(product_line) AS product_line, $trim(class) AS class, $trim(style) AS style,
    $time(sell_start_date) AS sell_start_date, $time(sell_end_date) AS sell_end_date,
    $time(discontinued_date) AS discontinued_date, $trim(rowguid) AS rowguid,
    $time(modified_date) AS modified_date)
FROM first_products

-- customers: cleaned customers
SELECT * REPLACE (
    coalesce(person_id, -1) AS person_id, coalesce(store_id, -1) AS store_id,
    upper($trim(account_number)) AS account_number, $trim(rowguid) AS rowguid,
    $time(modified_date) AS modified_date)
FROM first_customers

-- headers: the typed first row of each order
SELECT * REPLACE (
    $time(order_date) AS order_date, $time(due_date) AS due_date, $time(ship_date) AS ship_date,
    $amount(sub_total) AS sub_total, $amount(tax_amt) AS tax_amt, $amount(freight) AS freight,
    $amount(total_due) AS total_due)
FROM src_order_header WHERE sales_order_id IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY sales_order_id)

-- details: the typed first row of each order line
SELECT * REPLACE (
    $amount(unit_price) AS unit_price, $amount(unit_price_discount) AS unit_price_discount,
    $amount(line_total) AS line_total)
FROM src_order_detail WHERE sales_order_id IS NOT NULL AND sales_order_detail_id IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY sales_order_id, sales_order_detail_id)

-- sales_lines: order lines that name a product, under a header that names a customer
SELECT d.line_no, sales_order_id, sales_order_detail_id, product_id, order_qty, unit_price,
       unit_price_discount, line_total, customer_id, territory_id, online_order_flag, order_date,
       due_date, ship_date, sub_total, tax_amt, freight, total_due
FROM details d JOIN headers USING (sales_order_id)
WHERE product_id IS NOT NULL AND customer_id IS NOT NULL

-- facts: dated sales lines whose product and customer exist
SELECT s.*, p.name, p.color, p.product_line, p.standard_cost, c.account_number,
       strftime(order_date, '%Y-%m') AS year_month
FROM sales_lines s JOIN products p USING (product_id) JOIN customers c USING (customer_id)
WHERE order_date IS NOT NULL

-- calendar_facts: those within the calendar dimension
SELECT * FROM facts WHERE year(order_date) BETWEEN 2019 AND 2026

-- loaded_headers: orders whose customer exists
SELECT * FROM headers SEMI JOIN first_customers USING (customer_id)

-- loaded_details: their lines whose product exists
SELECT * FROM details
SEMI JOIN loaded_headers USING (sales_order_id) SEMI JOIN first_products USING (product_id)

-- amounts: every readable value that is checked for outliers
SELECT * FROM (
    SELECT 'product' AS source_name, line_no, product_id, NULL::BIGINT AS sales_order_id,
           NULL::BIGINT AS sales_order_detail_id, unnest([1, 2, 3]) AS place,
           unnest(['standard_cost', 'list_price', 'weight']) AS column_name,
           unnest([standard_cost, list_price, weight]) AS amount
    FROM products
    UNION ALL
    SELECT 'order_detail', line_no, product_id, sales_order_id, sales_order_detail_id,
           unnest([1, 2]), unnest(['unit_price', 'line_total']), unnest([unit_price, line_total])
    FROM details
) WHERE amount IS NOT NULL

-- fences: quartiles and bounds per column
SELECT *, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM (
    SELECT source_name, column_name, quantile_cont(amount::DECIMAL(24, 6), 0.25) AS q1,
           quantile_cont(amount::DECIMAL(24, 6), 0.75) AS q3
    FROM amounts GROUP BY ALL
)

-- outliers: rows with a value outside its bounds
SELECT source_name, line_no, product_id, sales_order_id, sales_order_detail_id,
       string_agg(column_name, ',' ORDER BY place) AS outlier_columns
FROM amounts JOIN fences USING (source_name, column_name)
WHERE amount NOT BETWEEN lower_bound AND upper_bound
GROUP BY ALL

-- zoned: every raw row with its key and zone
SELECT *, CASE WHEN NOT keyed THEN 'invalid' WHEN line_no > first_line THEN 'duplicates'
               ELSE 'valid' END AS zone
FROM (
    SELECT *, min(line_no) OVER (PARTITION BY source_name, key_id, key_line_id) AS first_line
    FROM (
        SELECT 'product' AS source_name, line_no, product_id AS key_id, NULL::BIGINT AS key_line_id,
               product_id IS NOT NULL AS keyed, 'product_id' AS key_names
        FROM src_product
        UNION ALL
        SELECT 'customer', line_no, customer_id, NULL, customer_id IS NOT NULL, 'customer_id'
        FROM src_customer
        UNION ALL
        SELECT 'order_header', line_no, sales_order_id, NULL, sales_order_id IS NOT NULL,
               'sales_order_id'
        FROM src_order_header
        UNION ALL
        SELECT 'order_detail', line_no, sales_order_id, sales_order_detail_id,
               sales_order_id IS NOT NULL AND sales_order_detail_id IS NOT NULL,
               'sales_order_id, sales_order_detail_id'
        FROM src_order_detail
    )
)

-- layouts: the number of fields of each source
SELECT * FROM (VALUES ('product', 25), ('customer', 7), ('order_header', 26), ('order_detail', 11))
    AS layout (source_name, expected_fields)

-- source_counts: the rows of each source by zone
SELECT source_name, expected_fields, count(zone) AS total_records,
       count(*) FILTER (zone = 'invalid') AS invalid_records,
       count(*) FILTER (zone = 'duplicates') AS duplicate_records,
       count(*) FILTER (zone = 'valid') AS valid_records,
       count(outlier_columns) AS outlier_records
FROM layouts LEFT JOIN zoned USING (source_name) LEFT JOIN outliers USING (source_name, line_no)
GROUP BY ALL

-- source_fields: the fields of each source
SELECT source_name, column_name, column_type, (place - 2)::INTEGER AS position
FROM (
    SELECT 'product' AS source_name, *, row_number() OVER () AS place FROM (DESCRIBE src_product)
    UNION ALL SELECT 'customer', *, row_number() OVER () FROM (DESCRIBE src_customer)
    UNION ALL SELECT 'order_header', *, row_number() OVER () FROM (DESCRIBE src_order_header)
    UNION ALL SELECT 'order_detail', *, row_number() OVER () FROM (DESCRIBE src_order_detail)
) WHERE column_name != 'line_no'

-- source_cells: every non-null raw value as text
UNPIVOT (
    SELECT 'product' AS source_name, COLUMNS(*)::VARCHAR FROM src_product
    UNION ALL BY NAME SELECT 'customer' AS source_name, COLUMNS(*)::VARCHAR FROM src_customer
    UNION ALL BY NAME SELECT 'order_header' AS source_name, COLUMNS(*)::VARCHAR FROM src_order_header
    UNION ALL BY NAME SELECT 'order_detail' AS source_name, COLUMNS(*)::VARCHAR FROM src_order_detail
) ON COLUMNS(* EXCLUDE (source_name, line_no)) INTO NAME column_name VALUE cell

-- field_counts: the filled and distinct values of each field, and the sum of its numerals
SELECT source_name, column_name, column_type, position, total_records, count(cell) AS filled,
       count(DISTINCT cell) AS different, coalesce(sum($amount(cell)), 0) AS summed
FROM source_fields JOIN source_counts USING (source_name)
LEFT JOIN source_cells USING (source_name, column_name)
GROUP BY ALL

-- judged_rules: every rule with its measured value, null where it cannot be measured
SELECT * REPLACE (if(is_known, severity, 'ERROR') AS severity),
       coalesce(CASE WHEN rule_type = 'COLUMN_EXISTS' THEN measured = 1
                     WHEN rule_type LIKE '%MIN' THEN measured >= threshold
                     ELSE measured <= threshold END, false) AS passed
FROM (
    SELECT r.*, f.summed,
           s.source_name IS NOT NULL AND rule_type IN (
               'ROW_COUNT_MIN', 'ROW_COUNT_MAX', 'NULL_RATIO_MAX', 'DUPE_RATIO_MAX',
               'OUTLIER_RATIO_MAX', 'COLUMN_EXISTS', 'TOTAL_SALES_MIN') AS is_known,
           CASE WHEN rule_type IN ('ROW_COUNT_MIN', 'ROW_COUNT_MAX') THEN s.total_records
                WHEN rule_type = 'COLUMN_EXISTS' THEN if(f.column_name IS NULL, NULL, 1)
                WHEN rule_type = 'TOTAL_SALES_MIN' THEN summed::DOUBLE
                ELSE CASE rule_type
                         WHEN 'NULL_RATIO_MAX' THEN s.total_records - filled
                         WHEN 'DUPE_RATIO_MAX'
                             THEN filled - different + greatest(s.total_records - filled - 1, 0)
                         WHEN 'OUTLIER_RATIO_MAX' THEN outlier_records
                     END / greatest(s.total_records, 1)
           END AS measured
    FROM (
        SELECT * REPLACE (coalesce(column_name, if(rule_type = 'TOTAL_SALES_MIN', 'line_total', NULL))
                          AS column_name)
        FROM quality_rules
    ) r
    LEFT JOIN source_counts s ON s.source_name = r.source_name
    LEFT JOIN field_counts f ON f.source_name = r.source_name AND f.column_name = r.column_name
)

-- landed: the dropped lines of known sources, split and judged
SELECT *, len(fields) AS field_count,
       $integer(first_field) IS NULL
           OR (source_name = 'order_detail' AND $integer(second_field) IS NULL) AS keyless,
       CASE WHEN line = '' THEN 'blank' WHEN len(fields) > expected_fields THEN 'rejected'
            ELSE 'staged' END AS outcome
FROM (
    SELECT *, string_split(line, chr(9)) AS fields, fields[1] AS first_field,
           fields[2] AS second_field
    FROM landing_lines JOIN layouts USING (source_name)
)

-- landed_details: the winning dropped line of each order line
SELECT $integer(first_field) AS sales_order_id, $integer(second_field) AS sales_order_detail_id,
       $integer(product) AS product_id, $integer(qty) AS order_qty, $amount(price) AS unit_price,
       $amount(total) AS line_total, drop_date
FROM (
    SELECT *, fields[4] AS qty, fields[5] AS product, fields[7] AS price, fields[9] AS total
    FROM landed WHERE source_name = 'order_detail' AND outcome = 'staged' AND NOT keyless
)
QUALIFY row_number() OVER (
    PARTITION BY sales_order_id, sales_order_detail_id ORDER BY drop_date DESC, line_no) = 1

-- product_changes: the catalog against its snapshot
SELECT product_id,
       CASE WHEN is_new THEN 'NEW' WHEN is_gone THEN 'DELETED'
            WHEN differing = '' THEN 'UNCHANGED' ELSE 'UPDATED' END AS cdc_status,
       if(cdc_status = 'UPDATED', differing, NULL) AS changed_columns
FROM (
    SELECT coalesce(s.product_id, t.product_id) AS product_id, t.product_id IS NULL AS is_new,
           s.product_id IS NULL AS is_gone,
           concat_ws(',', if(coalesce(s.name, '') != coalesce(t.name, ''), 'name', NULL),
                     if(s.list_price IS DISTINCT FROM t.list_price, 'list_price', NULL),
                     if(s.standard_cost IS DISTINCT FROM t.standard_cost, 'standard_cost', NULL),
                     if(s.color != coalesce(t.color, ''), 'color', NULL)) AS differing
    FROM products s FULL JOIN product_snapshot t ON s.product_id = t.product_id
)

-- product_forms: each product request once, with its turn and the faults of its form
SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY submitted_at, request_id) AS turn,
       EXISTS (FROM src_order_detail d WHERE d.product_id = r.product_id) AS is_used,
       concat_ws(',',
           if($trim(name) != '', NULL, 'name'),
           if($trim(product_number) != '', NULL, 'product_number'),
           if($trim(make_flag) IN ('0', '1'), NULL, 'make_flag'),
           if($trim(finished_goods_flag) IN ('0', '1'), NULL, 'finished_goods_flag'),
           if($integer(safety_stock_level) > 0, NULL, 'safety_stock_level'),
           if($integer(reorder_point) > 0, NULL, 'reorder_point'),
           if($amount(standard_cost) >= 0, NULL, 'standard_cost'),
           if($amount(list_price) >= 0, NULL, 'list_price'),
           if(coalesce($trim(weight), '') = '' OR $amount(weight) >= 0, NULL, 'weight'),
           if(coalesce($trim(days_to_manufacture), '') = '' OR $integer(days_to_manufacture) >= 0,
              NULL, 'days_to_manufacture')) AS faults
FROM (SELECT DISTINCT * FROM product_requests) r

-- customer_forms: each customer request once, with its turn
SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY submitted_at, request_id) AS turn,
       EXISTS (FROM src_order_header h WHERE h.customer_id = r.customer_id) AS is_used
FROM (SELECT DISTINCT * FROM customer_requests) r

-- customer_turns: each customer's state, one request after the other
WITH RECURSIVE turns AS (
    SELECT customer_id, 0::BIGINT AS turn, NULL::VARCHAR AS outcome,
           if(line_no IS NULL, NULL, {
               person_id: person_id, store_id: store_id, territory_id: territory_id,
               account_number: nullif($trim(account_number), ''),
               modified_date: $time(modified_date)}) AS state
    FROM first_customers
    FULL JOIN (SELECT DISTINCT customer_id FROM customer_forms) USING (customer_id)
    UNION ALL
    SELECT r.customer_id, r.turn,
           CASE WHEN action NOT IN ('ADD', 'EDIT', 'DELETE') THEN 'UNKNOWN_ACTION'
                WHEN action = 'ADD' AND t.state IS NOT NULL THEN 'ALREADY_EXISTS'
                WHEN action != 'ADD' AND t.state IS NULL THEN 'NOT_FOUND'
                WHEN action = 'DELETE' AND is_used THEN 'REFERENCED' ELSE 'APPLIED' END AS verdict,
           CASE WHEN verdict != 'APPLIED' THEN t.state
                WHEN action != 'DELETE' THEN {
                    person_id: person_id, store_id: store_id, territory_id: territory_id,
                    account_number: nullif($trim(account_number), ''), modified_date: submitted_at}
           END
    FROM turns t JOIN customer_forms r ON r.customer_id = t.customer_id AND r.turn = t.turn + 1
)
SELECT * FROM turns

-- edited_customers: those that are present after their last request
SELECT customer_id, unnest(state), applied_requests
FROM (
    SELECT *, count(*) FILTER (outcome = 'APPLIED') OVER one AS applied_requests
    FROM customer_turns WINDOW one AS (PARTITION BY customer_id)
    QUALIFY turn = max(turn) OVER one
) WHERE state IS NOT NULL

-- single_entries: audit entries without their later rewrites, with their complete JSON objects
SELECT * EXCLUDE (entry_no), min(entry_no) AS entry_no,
       if(json_valid(old_value) AND $trim(old_value) LIKE '{%', old_value, NULL) AS old_object,
       if(json_valid(new_value) AND $trim(new_value) LIKE '{%', new_value, NULL) AS new_object
FROM audit_log GROUP BY ALL

-- product_versions: each state of a product, until its next entry
SELECT record_id,
       (row_number() OVER (PARTITION BY record_id ORDER BY logged_at, entry_no))::INTEGER AS version,
       entry_no, logged_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       json_extract_string(new_object, 'name') AS name,
       json_extract_string(new_object, 'color') AS color, $amount(price) AS list_price
FROM (
    SELECT *, json_extract_string(new_object, 'list_price') AS price,
           lead(logged_at) OVER (PARTITION BY record_id ORDER BY logged_at, entry_no) AS valid_to
    FROM single_entries
    WHERE entity = 'Product' AND status = 'SUCCESS' AND record_id IS NOT NULL
      AND action IN ('ADD', 'EDIT', 'DELETE')
) WHERE action != 'DELETE'

-- past_runs: each run once
SELECT DISTINCT * FROM run_history
