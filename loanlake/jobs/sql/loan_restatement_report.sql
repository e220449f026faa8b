-- loan_restatement_report: expected rows, stated in DuckDB SQL over the feed tables.
WITH now AS (
  SELECT loan_id, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(substr(customerId, 4, 11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(customerId, 4, 11)) AS BIGINT) END AS customer_id,
         CASE WHEN regexp_full_match(paymentPeriod, '[+-]?[0-9]+') THEN TRY_CAST(paymentPeriod AS INTEGER) END AS payment_period,
         CASE WHEN regexp_full_match(loanAmount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)') THEN TRY_CAST(loanAmount AS DOUBLE) END AS loan_amount,
         currencyType AS currency_type,
         evaluationChannel AS evaluation_channel,
         CASE WHEN regexp_full_match(interest_rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)') THEN TRY_CAST(interest_rate AS DOUBLE) END AS interest_rate,
         input_file AS InputFile,
         CAST(file_modified AS TIMESTAMP) AS file_modified
  FROM (SELECT * FROM loan_register_feed
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY file_modified DESC, input_file DESC, date DESC NULLS LAST, customerId DESC NULLS LAST, paymentPeriod DESC NULLS LAST,
    loanAmount DESC NULLS LAST, currencyType DESC NULLS LAST, evaluationChannel DESC NULLS LAST, interest_rate DESC NULLS LAST) = 1)
), past AS (
  SELECT loan_id, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(substr(customerId, 4, 11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(customerId, 4, 11)) AS BIGINT) END AS customer_id,
         CASE WHEN regexp_full_match(paymentPeriod, '[+-]?[0-9]+') THEN TRY_CAST(paymentPeriod AS INTEGER) END AS payment_period,
         CASE WHEN regexp_full_match(loanAmount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)') THEN TRY_CAST(loanAmount AS DOUBLE) END AS loan_amount,
         currencyType AS currency_type,
         evaluationChannel AS evaluation_channel,
         CASE WHEN regexp_full_match(interest_rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)') THEN TRY_CAST(interest_rate AS DOUBLE) END AS interest_rate,
         input_file AS InputFile,
         CAST(file_modified AS TIMESTAMP) AS file_modified
  FROM (SELECT * FROM loan_register_feed WHERE file_modified < TIMESTAMP '2024-10-01'
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY file_modified DESC, input_file DESC, date DESC NULLS LAST, customerId DESC NULLS LAST, paymentPeriod DESC NULLS LAST,
    loanAmount DESC NULLS LAST, currencyType DESC NULLS LAST, evaluationChannel DESC NULLS LAST, interest_rate DESC NULLS LAST) = 1)
), known AS (
  SELECT *, TRUE AS today, loan_id NOT IN (SELECT loan_id FROM past) AS late FROM now
  UNION ALL SELECT *, FALSE, FALSE FROM past
), amounts AS (
  SELECT *, CASE WHEN isfinite(loan_amount) THEN loan_amount ELSE 0 END AS amount FROM known
)
SELECT CAST(date_trunc('month', date) AS DATE) AS month, currency_type,
       count(*) FILTER (NOT today) AS loans_then, coalesce(sum(amount) FILTER (NOT today), 0) AS amount_then,
       count(*) FILTER (today) AS loans_now, coalesce(sum(amount) FILTER (today), 0) AS amount_now,
       coalesce(sum(amount) FILTER (late), 0) AS late_amount, amount_now - amount_then - late_amount AS corrected_amount
FROM amounts GROUP BY ALL
