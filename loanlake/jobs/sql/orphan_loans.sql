-- orphan_loans: expected rows, stated in DuckDB SQL over the feed tables.
WITH known AS (SELECT DISTINCT CASE WHEN regexp_full_match(trim(substr(customerId, 4)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(customerId, 4)) AS BIGINT) END AS id FROM customer_feed),
l AS (SELECT CASE WHEN regexp_full_match(trim(substr(customerId, 4, 11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(customerId, 4, 11)) AS BIGINT) END AS customer_id, input_file FROM loan_feed)
SELECT customer_id, count(*) AS loans, count(DISTINCT input_file) AS files FROM l
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT id FROM known WHERE id IS NOT NULL)
GROUP BY customer_id
