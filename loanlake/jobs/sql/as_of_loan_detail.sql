-- as_of_loan_detail: expected rows, stated in DuckDB SQL over the feed tables.
WITH loans AS (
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
), driver_typed AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?') THEN TRY_CAST(regexp_extract(date, '^([0-9]{4})', 1) || '-' || lpad(coalesce(nullif(regexp_extract(date, '^[0-9]{4}-([0-9]{1,2})', 1), ''), '1'), 2, '0') || '-' || lpad(coalesce(nullif(regexp_extract(date, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1'), 2, '0') AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(substr(customerId, 4, 11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(customerId, 4, 11)) AS BIGINT) END AS customer_id,
         CASE WHEN regexp_full_match(monthly_salary, '[+-]?[0-9]+') THEN TRY_CAST(monthly_salary AS INTEGER) END AS monthly_salary,
         CASE WHEN regexp_full_match(health_score, '[+-]?[0-9]+') THEN TRY_CAST(health_score AS INTEGER) END AS health_score,
         CASE WHEN regexp_full_match(current_debt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)') THEN TRY_CAST(current_debt AS DOUBLE) END AS current_debt,
         category, input_file AS InputFile, file_modified,
         date AS raw_date, customerId AS raw_id, monthly_salary AS raw_salary,
         health_score AS raw_score, current_debt AS raw_debt
  FROM driver_feed
), driver_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, date
      ORDER BY file_modified DESC, InputFile DESC, raw_date DESC NULLS LAST, raw_id DESC NULLS LAST,
               CAST(monthly_salary AS VARCHAR) DESC NULLS LAST, CAST(health_score AS VARCHAR) DESC NULLS LAST,
               CAST(current_debt AS VARCHAR) DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM driver_typed) WHERE rn = 1
), risk AS (
  SELECT date, customer_id,
         coalesce(monthly_salary, (SELECT min(monthly_salary) FROM driver_typed)) AS monthly_salary,
         coalesce(health_score, 100) AS health_score,
         CASE WHEN current_debt IS NULL OR isnan(current_debt) THEN 0.0 ELSE current_debt END AS current_debt,
         coalesce(category, 'OTHERS') AS category,
         InputFile,
         CASE WHEN coalesce(health_score, 100) < 100 THEN 'True' ELSE 'False' END AS flag
  FROM driver_latest
), asof_rows AS (
  SELECT l.date, l.customer_id, l.payment_period, l.loan_amount, l.currency_type, l.evaluation_channel,
         l.interest_rate, r.monthly_salary, r.health_score, r.current_debt, r.category, r.flag,
         r.date AS risk_date
  FROM loans l LEFT JOIN LATERAL (
    SELECT * FROM risk r WHERE r.customer_id = l.customer_id AND r.date <= l.date
    ORDER BY r.date DESC LIMIT 1) r ON true
)
SELECT * FROM asof_rows
