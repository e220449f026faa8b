-- new_driver_lines: expected rows, stated in DuckDB SQL over the feed tables.
SELECT date, customerId, CASE WHEN regexp_full_match(monthly_salary, '[+-]?[0-9]+') THEN TRY_CAST(monthly_salary AS INTEGER) END AS monthly_salary, CASE WHEN regexp_full_match(health_score, '[+-]?[0-9]+') THEN TRY_CAST(health_score AS INTEGER) END AS health_score,
       CASE WHEN regexp_full_match(current_debt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)') THEN TRY_CAST(current_debt AS DOUBLE) END AS current_debt, category, input_file AS InputFile
FROM driver_feed
WHERE CAST(file_modified AS TIMESTAMP) > coalesce((SELECT max(CAST(watermark_time AS TIMESTAMP)) FROM load_watermarks
                                                   WHERE process_name = 'customer_driver'), TIMESTAMP '0001-01-01')
