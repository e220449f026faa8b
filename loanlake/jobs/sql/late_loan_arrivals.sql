-- late_loan_arrivals: expected rows, stated in DuckDB SQL over the feed tables.
SELECT input_file, customerId, loan_date, landed_date, days_late FROM (
  SELECT input_file, customerId, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS loan_date, CAST(file_modified AS DATE) AS landed_date,
         CAST(date_diff('day', CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END, CAST(file_modified AS DATE)) AS INTEGER) AS days_late
  FROM loan_feed) WHERE loan_date IS NOT NULL AND days_late > 30
