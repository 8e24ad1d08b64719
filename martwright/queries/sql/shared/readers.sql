/* Expressions that the other files call as $name(column). Here @ stands for the column. */

-- amount: a decimal numeral, else null
CASE WHEN regexp_full_match($trim(@), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
     THEN try_cast($trim(@) AS DECIMAL(18, 4)) END

-- integer: a whole number, else null
CASE WHEN regexp_full_match($trim(@), '[+-]?[0-9]+') THEN try_cast($trim(@) AS BIGINT) END

-- time: a real date with an optional time of day, else null
CASE WHEN regexp_full_match($trim(@), '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?)?')
          AND NOT starts_with($trim(@), '0000')
     THEN try_cast($trim(@) AS TIMESTAMP) END

-- color: title case, with one spelling for none
CASE WHEN lower(coalesce($trim(@), '')) IN ('', 'na') THEN 'N/A'
     ELSE array_to_string([upper(run[1]) || lower(run[2:])
                           FOR run IN regexp_extract_all($trim(@), '\pL+|\PL+')], '') END

-- trim: without Unicode white space at either end
regexp_replace(@, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')

-- total: a sum of money as a double, 0 if there is nothing to sum
coalesce(sum(@), 0)::DOUBLE

-- quantity: a sum of whole numbers, 0 if there is nothing to sum
coalesce(sum(@), 0)::BIGINT

-- average: the exact mean, rounded half up to cents
(sign(sum(@)) * (((abs(sum(@)) * 20000)::HUGEINT + 100 * count(@)) // (200 * nullif(count(@), 0))) / 100)
