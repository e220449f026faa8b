-- relanded_loan_files: expected rows, stated in DuckDB SQL over the feed tables.
WITH contents AS (
  SELECT input_file, max(CAST(file_modified AS TIMESTAMP)) AS file_modified, count(*) AS lines,
         list_sort(list(CAST(list_value(date, customerId, paymentPeriod, loanAmount, currencyType, evaluationChannel, interest_rate) AS VARCHAR) || '|' || CAST(list_transform(list_value(date, customerId, paymentPeriod, loanAmount, currencyType, evaluationChannel, interest_rate), lambda x: x IS NULL) AS VARCHAR))) AS content
  FROM loan_feed GROUP BY input_file
), originals AS (
  SELECT *, first_value(input_file) OVER (PARTITION BY content ORDER BY file_modified, input_file) AS original_file,
            first_value(file_modified) OVER (PARTITION BY content ORDER BY file_modified, input_file) AS original_modified
  FROM contents
)
SELECT input_file, original_file, lines, CAST(epoch(file_modified) - epoch(original_modified) AS BIGINT) AS lag_seconds
FROM originals WHERE input_file <> original_file
