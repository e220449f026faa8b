-- customer_extract_drift: expected rows, stated in DuckDB SQL over the feed tables.
WITH lines AS (
  SELECT CASE WHEN regexp_full_match(trim(substr(customerId, 4)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(customerId, 4)) AS BIGINT) END AS customer_id, input_file, CAST(file_modified AS TIMESTAMP) AS file_modified,
         firstName, lastName, phone, email, gender, address, is_active FROM customer_feed
), per_file AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, input_file ORDER BY firstName DESC NULLS LAST,
      lastName DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST, gender DESC NULLS LAST,
      address DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
    FROM lines WHERE customer_id IS NOT NULL) WHERE rn = 1
), ordered AS (
  SELECT *, lag(struct_pack(firstName, lastName, phone, email, gender, address, is_active))
              OVER (PARTITION BY customer_id ORDER BY file_modified, input_file) AS prev
  FROM per_file
), files AS (
  SELECT input_file, file_modified, CAST(row_number() OVER (ORDER BY file_modified, input_file) AS INTEGER) AS n
  FROM (SELECT DISTINCT input_file, file_modified FROM per_file)),
pres AS (SELECT p.customer_id, f.n, struct_pack(firstName, lastName, phone, email, gender, address, is_active) AS a
         FROM per_file p JOIN files f USING (input_file))
SELECT f.input_file, f.file_modified, f.n AS extract_number,
  (SELECT count(*) FROM pres c WHERE c.n = f.n) AS customers,
  CASE WHEN f.n = 1 THEN 0 ELSE (SELECT count(*) FROM pres c WHERE c.n = f.n
        AND NOT EXISTS (SELECT 1 FROM pres p WHERE p.customer_id = c.customer_id AND p.n = f.n - 1)) END AS added,
  (SELECT count(*) FROM pres p WHERE p.n = f.n - 1
        AND NOT EXISTS (SELECT 1 FROM pres c WHERE c.customer_id = p.customer_id AND c.n = f.n)) AS dropped,
  (SELECT count(*) FROM pres c JOIN pres p ON p.customer_id = c.customer_id AND p.n = c.n - 1
        WHERE c.n = f.n AND c.a IS DISTINCT FROM p.a) AS changed
FROM files f
