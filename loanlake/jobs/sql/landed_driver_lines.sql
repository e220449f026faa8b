-- landed_driver_lines: expected rows, stated in DuckDB SQL over the feed tables.
SELECT date, customerId, monthly_salary, health_score, current_debt, category, input_file AS source_file
FROM driver_feed
