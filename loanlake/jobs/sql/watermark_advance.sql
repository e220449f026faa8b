-- watermark_advance: expected rows, stated in DuckDB SQL over the feed tables.
WITH marks AS (SELECT process_name, CAST(watermark_time AS TIMESTAMP) AS watermark_time FROM load_watermarks),
feeds AS (
  SELECT 'ingestion_customer' AS process_name, input_file, CAST(file_modified AS TIMESTAMP) AS file_modified FROM customer_feed
  UNION ALL SELECT 'customer_driver', input_file, CAST(file_modified AS TIMESTAMP) FROM driver_feed
  UNION ALL SELECT 'ingestion_transaction', input_file, CAST(file_modified AS TIMESTAMP) FROM loan_feed
), pending AS (
  SELECT f.* FROM feeds f
  WHERE f.file_modified > (SELECT max(watermark_time) FROM marks m WHERE m.process_name = f.process_name)
     OR (SELECT max(watermark_time) FROM marks m WHERE m.process_name = f.process_name) IS NULL
), procs AS (SELECT * FROM (VALUES ('ingestion_customer'), ('customer_driver'), ('ingestion_transaction')) t(process_name)), newest AS (
  SELECT p.process_name, max(x.file_modified) AS newest FROM procs p LEFT JOIN pending x USING (process_name)
  GROUP BY p.process_name)
SELECT n.process_name, CASE WHEN m.watermark_time IS NULL THEN n.newest WHEN n.newest IS NULL THEN m.watermark_time
                            ELSE greatest(m.watermark_time, n.newest) END AS watermark_time
FROM newest n LEFT JOIN marks m USING (process_name)
UNION ALL SELECT * FROM marks WHERE process_name NOT IN (SELECT process_name FROM procs)
