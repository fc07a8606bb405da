-- DuckDB reference SQL (tables registered as views under their names).
WITH listed AS (
  SELECT file_name, feed, batch_id, bytes, modified_at, header, bad_lines FROM feed_files
  WHERE feed IN ('products', 'orders', 'order_items') AND suffix(file_name, '.csv')),
req(feed, cols) AS (VALUES
  ('products', ['id', 'category', 'name', 'department', 'brand', 'retail_price', 'cost']),
  ('orders', ['order_id', 'user_id', 'status', 'created_at', 'returned_at', 'shipped_at', 'delivered_at', 'num_of_item']),
  ('order_items', ['id', 'order_id', 'user_id', 'product_id', 'status', 'created_at', 'returned_at', 'shipped_at', 'delivered_at', 'sale_price'])),
viol AS (
  SELECT DISTINCT 'orders' AS feed, file_name, 'order_id' AS col FROM shop_orders WHERE (order_id IS NULL OR order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))
  UNION ALL
  SELECT DISTINCT 'orders' AS feed, file_name, 'user_id' AS col FROM shop_orders WHERE (user_id IS NULL OR user_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))
  UNION ALL
  SELECT DISTINCT 'order_items' AS feed, file_name, 'id' AS col FROM order_items WHERE (id IS NULL OR id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))
  UNION ALL
  SELECT DISTINCT 'order_items' AS feed, file_name, 'order_id' AS col FROM order_items WHERE (order_id IS NULL OR order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))
  UNION ALL
  SELECT DISTINCT 'order_items' AS feed, file_name, 'user_id' AS col FROM order_items WHERE (user_id IS NULL OR user_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))
  UNION ALL
  SELECT DISTINCT 'products' AS feed, file_name, 'id' AS col FROM products WHERE (id IS NULL OR id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))
  UNION ALL
  SELECT DISTINCT 'products' AS feed, file_name, 'cost' AS col FROM products WHERE (cost IS NULL)),
rowcount AS (
  SELECT 'orders' AS feed, file_name, count(*) AS n FROM shop_orders GROUP BY 2
  UNION ALL SELECT 'order_items', file_name, count(*) FROM order_items GROUP BY 2
  UNION ALL SELECT 'products', file_name, count(*) FROM products GROUP BY 2),
checked AS (
  SELECT l.*, coalesce(rc.n, 0) AS n_rows,
         list_sort(list_filter(req.cols, lambda x: NOT list_contains(coalesce(l.header, []::VARCHAR[]), x))) AS missing_cols,
         coalesce((SELECT list_sort(list(v.col)) FROM viol v
                   WHERE v.feed = l.feed AND v.file_name = l.file_name AND list_contains(l.header, v.col)), []::VARCHAR[]) AS null_violations
  FROM listed l JOIN req USING (feed) LEFT JOIN rowcount rc ON rc.feed = l.feed AND rc.file_name = l.file_name),
verdicts AS (
  SELECT *, (len(missing_cols) = 0 AND len(null_violations) = 0 AND bad_lines = 0) AS passed FROM checked),
runs AS (SELECT DISTINCT batch_id FROM feed_files),
feeds(file_type) AS (VALUES ('products'), ('orders'), ('order_items'))
SELECT r.batch_id, f.file_type, count(v.file_name) AS total_files,
       count(v.file_name) FILTER (WHERE v.passed) AS number_validated,
       coalesce(list_sort(list(v.file_name) FILTER (WHERE NOT v.passed)), []::VARCHAR[]) AS files_failed_to_validate,
       count(v.file_name) FILTER (WHERE v.passed) > 0 AS validation_success
FROM runs r CROSS JOIN feeds f LEFT JOIN verdicts v ON v.batch_id = r.batch_id AND v.feed = f.file_type
GROUP BY 1, 2
