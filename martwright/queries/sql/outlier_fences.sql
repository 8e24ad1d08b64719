SELECT source_name, column_name, count(*) AS value_count, f.q1::DOUBLE AS q1, f.q3::DOUBLE AS q3,
       (f.q3 - f.q1)::DOUBLE AS iqr, f.lower_bound::DOUBLE AS lower_bound,
       f.upper_bound::DOUBLE AS upper_bound,
       count(*) FILTER (amount NOT BETWEEN f.lower_bound AND f.upper_bound) AS outlier_count
FROM amounts JOIN fences f USING (source_name, column_name)
GROUP BY ALL
