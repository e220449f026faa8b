-- csv_infer_scan: expected rows, stated in DuckDB SQL over the feed tables.
WITH v AS (
  SELECT name AS column_name, value FROM (
    SELECT * FROM (SELECT date, customerId, paymentPeriod, loanAmount, currencyType, evaluationChannel, interest_rate FROM loan_feed)
    UNPIVOT INCLUDE NULLS (value FOR name IN (date, customerId, paymentPeriod, loanAmount, currencyType, evaluationChannel, interest_rate)))
  WHERE value IS NOT NULL AND value <> ''),
c AS (SELECT * FROM (VALUES ('date'), ('customerId'), ('paymentPeriod'), ('loanAmount'), ('currencyType'),
                            ('evaluationChannel'), ('interest_rate')) t(column_name)),
s AS (SELECT column_name, count(*) AS n,
        count(*) FILTER (WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL) AS i,
        count(*) FILTER (WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL) AS b,
        count(*) FILTER (WHERE regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)')) AS d,
        count(*) FILTER (WHERE lower(value) IN ('true', 'false')) AS bo
      FROM v GROUP BY column_name)
SELECT c.column_name, CASE WHEN coalesce(n, 0) = 0 THEN 'string' WHEN i = n THEN 'int' WHEN b = n THEN 'bigint'
                           WHEN d = n THEN 'double' WHEN bo = n THEN 'boolean' ELSE 'string' END AS inferred_type,
       coalesce(n, 0) AS non_null
FROM c LEFT JOIN s USING (column_name)
