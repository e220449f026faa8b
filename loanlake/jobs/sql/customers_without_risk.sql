-- customers_without_risk: expected rows, stated in DuckDB SQL over the feed tables.
WITH c AS (
  SELECT CASE WHEN regexp_full_match(trim(substr(customerId, 4)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(customerId, 4)) AS BIGINT) END AS customer_id, is_active, input_file, file_modified FROM customer_feed),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY file_modified DESC, input_file DESC,
                              is_active DESC NULLS LAST) AS rn FROM c WHERE customer_id IS NOT NULL) WHERE rn = 1),
r AS (SELECT DISTINCT CASE WHEN regexp_full_match(trim(substr(customerId, 4, 11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(customerId, 4, 11)) AS BIGINT) END AS id FROM driver_feed)
SELECT customer_id, is_active AS active_status FROM cur
WHERE customer_id NOT IN (SELECT id FROM r WHERE id IS NOT NULL)
