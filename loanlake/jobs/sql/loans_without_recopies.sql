-- loans_without_recopies: expected rows, stated in DuckDB SQL over the feed tables.
WITH contents AS (
  SELECT input_file, max(CAST(file_modified AS TIMESTAMP)) AS file_modified, count(*) AS lines,
         list_sort(list(CAST(list_value(date, customerId, paymentPeriod, loanAmount, currencyType, evaluationChannel, interest_rate) AS VARCHAR) || '|' || CAST(list_transform(list_value(date, customerId, paymentPeriod, loanAmount, currencyType, evaluationChannel, interest_rate), lambda x: x IS NULL) AS VARCHAR))) AS content
  FROM loan_feed GROUP BY input_file
), originals AS (
  SELECT *, first_value(input_file) OVER (PARTITION BY content ORDER BY file_modified, input_file) AS original_file,
            first_value(file_modified) OVER (PARTITION BY content ORDER BY file_modified, input_file) AS original_modified
  FROM contents
), loans AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(substr(customerId, 4, 11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(customerId, 4, 11)) AS BIGINT) END AS customer_id,
         CASE WHEN regexp_full_match(paymentPeriod, '[+-]?[0-9]+') THEN TRY_CAST(paymentPeriod AS INTEGER) END AS payment_period,
         CASE WHEN regexp_full_match(loanAmount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)') THEN TRY_CAST(loanAmount AS DOUBLE) END AS loan_amount,
         currencyType AS currency_type,
         evaluationChannel AS evaluation_channel,
         CASE WHEN regexp_full_match(interest_rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)') THEN TRY_CAST(interest_rate AS DOUBLE) END AS interest_rate,
         input_file AS InputFile,
         CAST(file_modified AS TIMESTAMP) AS file_modified
  FROM loan_feed
)
SELECT date, customer_id, payment_period, loan_amount, currency_type, evaluation_channel, interest_rate, InputFile
FROM loans WHERE InputFile IN (SELECT input_file FROM originals WHERE input_file = original_file)
