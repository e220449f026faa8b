-- file_load_audit: expected rows, stated in DuckDB SQL over the feed tables.
WITH marks AS (SELECT process_name, CAST(watermark_time AS TIMESTAMP) AS watermark_time FROM load_watermarks),
feeds AS (
  SELECT 'ingestion_customer' AS process_name, input_file, CAST(file_modified AS TIMESTAMP) AS file_modified FROM customer_feed
  UNION ALL SELECT 'customer_driver', input_file, CAST(file_modified AS TIMESTAMP) FROM driver_feed
  UNION ALL SELECT 'ingestion_transaction', input_file, CAST(file_modified AS TIMESTAMP) FROM loan_feed
), pending AS (
  SELECT f.* FROM feeds f
  WHERE f.file_modified > (SELECT max(watermark_time) FROM marks m WHERE m.process_name = f.process_name)
     OR (SELECT max(watermark_time) FROM marks m WHERE m.process_name = f.process_name) IS NULL
), procs AS (SELECT * FROM (VALUES ('ingestion_customer'), ('customer_driver'), ('ingestion_transaction')) t(process_name))
SELECT CASE f.process_name WHEN 'ingestion_customer' THEN 'customers' WHEN 'customer_driver' THEN 'drivers' ELSE 'loans' END AS feed,
       f.input_file, max(f.file_modified) AS file_modified, count(*) AS lines,
       coalesce(max(f.file_modified) > (SELECT max(watermark_time) FROM marks m WHERE m.process_name = f.process_name), true) AS is_new
FROM feeds f GROUP BY f.process_name, f.input_file
