-- customer_id_normalization: expected rows, stated in DuckDB SQL over the feed tables.
SELECT raw_id, CASE WHEN regexp_full_match(trim(substr(raw_id, 4, 11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(raw_id, 4, 11)) AS BIGINT) END AS id_short, CASE WHEN regexp_full_match(trim(substr(raw_id, 4)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(raw_id, 4)) AS BIGINT) END AS id_full,
       (CASE WHEN regexp_full_match(trim(substr(raw_id, 4, 11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(raw_id, 4, 11)) AS BIGINT) END) IS DISTINCT FROM (CASE WHEN regexp_full_match(trim(substr(raw_id, 4)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(raw_id, 4)) AS BIGINT) END) AS disagree, count(*) AS occurrences
FROM (SELECT customerId AS raw_id FROM customer_feed UNION ALL SELECT customerId FROM driver_feed
      UNION ALL SELECT customerId FROM loan_feed) WHERE raw_id IS NOT NULL GROUP BY raw_id
