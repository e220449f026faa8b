-- driver_quarantine: expected rows, stated in DuckDB SQL over the feed tables.
SELECT * FROM (
  SELECT input_file, date, customerId, monthly_salary, health_score, current_debt, category,
         list_filter([CASE WHEN NOT coalesce(regexp_full_match(trim(customerId), '[Cc][Uu][Ss][0-9]{11}'), false) THEN 'bad_id' END, CASE WHEN NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL, false) THEN 'bad_date' END, CASE WHEN monthly_salary IS NOT NULL AND NOT regexp_full_match(monthly_salary, '[+-]?[0-9]+') THEN 'bad_salary' END, CASE WHEN health_score IS NOT NULL AND NOT regexp_full_match(health_score, '[0-9]+') THEN 'bad_score' END, CASE WHEN current_debt IS NOT NULL AND NOT regexp_full_match(current_debt, '[0-9]+(\.[0-9]+)?') THEN 'bad_debt' END], lambda x: x IS NOT NULL) AS reasons
  FROM driver_feed) WHERE len(reasons) > 0
