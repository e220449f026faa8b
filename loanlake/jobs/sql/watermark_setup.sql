-- watermark_setup: expected rows, stated in DuckDB SQL over the feed tables.
WITH marks AS (SELECT process_name, CAST(watermark_time AS TIMESTAMP) AS watermark_time FROM load_watermarks)
SELECT * FROM marks
UNION ALL
SELECT p, TIMESTAMP '1970-01-01 00:00:00' FROM (VALUES ('ingestion_customer'), ('customer_driver'), ('ingestion_transaction')) t(p)
WHERE p NOT IN (SELECT process_name FROM marks WHERE process_name IS NOT NULL)
