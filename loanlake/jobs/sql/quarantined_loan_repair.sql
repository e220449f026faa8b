-- quarantined_loan_repair: expected rows, stated in DuckDB SQL over the feed tables.
WITH quarantine AS (
  SELECT * FROM (SELECT *, list_filter([CASE WHEN NOT coalesce(regexp_full_match(trim(customerId), '[Cc][Uu][Ss][0-9]{11}'), false) THEN 'bad_id' END, CASE WHEN (CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END) IS NULL THEN 'bad_date' END, CASE WHEN NOT coalesce(regexp_full_match(paymentPeriod, '[0-9]*[1-9][0-9]*'), false) THEN 'bad_term' END, CASE WHEN NOT coalesce(regexp_full_match(loanAmount, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(loanAmount AS DOUBLE) > 0, false) THEN 'bad_amount' END, CASE WHEN NOT coalesce(currencyType IN ('USD', 'EUR', 'GBP'), false) THEN 'bad_currency' END, CASE WHEN NOT coalesce(evaluationChannel IN ('ONLINE', 'BRANCH', 'AGENT', 'MOBILE'), false) THEN 'bad_channel' END, CASE WHEN NOT coalesce(regexp_full_match(interest_rate, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(interest_rate AS DOUBLE) BETWEEN 0 AND 100, false) THEN 'bad_rate' END], lambda x: x IS NOT NULL) AS reasons FROM loan_feed) WHERE len(reasons) > 0
), trimmed AS (
  SELECT trim(date, ' ') AS date, upper(trim(customerId, ' ')) AS customerId, trim(paymentPeriod, ' ') AS paymentPeriod, trim(loanAmount, ' ') AS loanAmount,
         upper(trim(currencyType, ' ')) AS currencyType, upper(trim(evaluationChannel, ' ')) AS evaluationChannel, trim(interest_rate, ' ') AS interest_rate,
         input_file, file_modified, reasons AS broken
  FROM quarantine
), days AS (
  SELECT * REPLACE (regexp_replace(date, ' ([01][0-9]|2[0-3]):[0-5][0-9]$', '') AS date) FROM trimmed
), proper AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN lpad(split_part(date, '/', 1), 2, '0') || '/' || lpad(split_part(date, '/', 2), 2, '0') || '/' || split_part(date, '/', 3)
         WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN lpad(split_part(date, '-', 3), 2, '0') || '/' || lpad(split_part(date, '-', 2), 2, '0') || '/' || split_part(date, '-', 1)
         ELSE date END AS date,
    CASE WHEN regexp_full_match(customerId, '.*[0-9]{11}-[0-9]{2}') THEN left(customerId, -3) ELSE customerId END AS customerId,
    regexp_replace(paymentPeriod, ' months$', '') AS paymentPeriod,
    CASE WHEN regexp_full_match(loanAmount, '[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?') THEN replace(loanAmount, ',', '') ELSE loanAmount END AS loanAmount,
    regexp_replace(interest_rate, '%$', '') AS interest_rate)
  FROM days
), judged AS (
  SELECT *, list_filter([CASE WHEN NOT coalesce(regexp_full_match(trim(customerId), '[Cc][Uu][Ss][0-9]{11}'), false) THEN 'bad_id' END, CASE WHEN (CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END) IS NULL THEN 'bad_date' END, CASE WHEN NOT coalesce(regexp_full_match(paymentPeriod, '[0-9]*[1-9][0-9]*'), false) THEN 'bad_term' END, CASE WHEN NOT coalesce(regexp_full_match(loanAmount, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(loanAmount AS DOUBLE) > 0, false) THEN 'bad_amount' END, CASE WHEN NOT coalesce(currencyType IN ('USD', 'EUR', 'GBP'), false) THEN 'bad_currency' END, CASE WHEN NOT coalesce(evaluationChannel IN ('ONLINE', 'BRANCH', 'AGENT', 'MOBILE'), false) THEN 'bad_channel' END, CASE WHEN NOT coalesce(regexp_full_match(interest_rate, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(interest_rate AS DOUBLE) BETWEEN 0 AND 100, false) THEN 'bad_rate' END], lambda x: x IS NOT NULL) AS reasons FROM proper
), loans AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(substr(customerId, 4, 11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(customerId, 4, 11)) AS BIGINT) END AS customer_id,
         CASE WHEN regexp_full_match(paymentPeriod, '[+-]?[0-9]+') THEN TRY_CAST(paymentPeriod AS INTEGER) END AS payment_period,
         CASE WHEN regexp_full_match(loanAmount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)') THEN TRY_CAST(loanAmount AS DOUBLE) END AS loan_amount,
         currencyType AS currency_type,
         evaluationChannel AS evaluation_channel,
         CASE WHEN regexp_full_match(interest_rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)') THEN TRY_CAST(interest_rate AS DOUBLE) END AS interest_rate,
         input_file AS InputFile,
         CAST(file_modified AS TIMESTAMP) AS file_modified, broken AS reasons
  FROM judged WHERE len(judged.reasons) = 0
)
SELECT * EXCLUDE (file_modified) FROM loans
