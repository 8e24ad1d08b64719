SELECT line_no, file_name, $integer(f1) AS sales_order_id, $time(f3) AS order_date,
       $time(f4) AS due_date, $time(f5) AS ship_date, $integer(f6) AS status,
       $integer(f7) AS online_order_flag, nullif($trim(f8), '') AS sales_order_number,
       $integer(f11) AS customer_id, $integer(f13) AS territory_id, $amount(f20) AS sub_total,
       $amount(f21) AS tax_amt, $amount(f22) AS freight, $amount(f23) AS total_due,
       nullif($trim(f24), '') AS comment, $time(f26) AS modified_date
FROM (
    SELECT line_no, file_name, fields[1] AS f1, fields[3] AS f3, fields[4] AS f4, fields[5] AS f5,
           fields[6] AS f6, fields[7] AS f7, fields[8] AS f8, fields[11] AS f11, fields[13] AS f13,
           fields[20] AS f20, fields[21] AS f21, fields[22] AS f22, fields[23] AS f23,
           fields[24] AS f24, fields[26] AS f26
    FROM landed WHERE source_name = 'order_header' AND outcome = 'staged'
)
