-- DuckDB reference SQL (tables registered as views under their names).
WITH RECURSIVE listed AS (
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
own AS (
  SELECT r.batch_id,
         count(v.file_name) FILTER (WHERE v.feed = 'products' AND v.passed) AS pass_p,
         count(v.file_name) FILTER (WHERE v.feed = 'orders' AND v.passed) AS pass_o,
         count(v.file_name) FILTER (WHERE v.feed = 'order_items' AND v.passed) AS pass_i,
         count(v.file_name) FILTER (WHERE v.feed = 'products') AS files_p,
         count(v.file_name) FILTER (WHERE v.feed = 'orders') AS files_o,
         count(v.file_name) FILTER (WHERE v.feed = 'order_items') AS files_i,
         row_number() OVER (ORDER BY r.batch_id) AS rn
  FROM runs r LEFT JOIN verdicts v ON v.batch_id = r.batch_id GROUP BY r.batch_id),
walk AS (
  SELECT rn, batch_id, 0::BIGINT AS w_p, 0::BIGINT AS w_o, 0::BIGINT AS w_i, false AS staged,
         (pass_o > 0 AND pass_i > 0 AND pass_p > 0) AS passed
  FROM own WHERE rn = 1
  UNION ALL
  SELECT o.rn, o.batch_id,
         CASE WHEN w.passed THEN 0 ELSE w.w_p + x.pass_p END,
         CASE WHEN w.passed THEN 0 ELSE w.w_o + x.pass_o END,
         CASE WHEN w.passed THEN 0 ELSE w.w_i + x.pass_i END,
         w.staged OR w.passed,
         ((CASE WHEN w.passed THEN 0 ELSE w.w_o + x.pass_o END) + o.pass_o > 0)
         AND ((CASE WHEN w.passed THEN 0 ELSE w.w_i + x.pass_i END) + o.pass_i > 0)
         AND ((CASE WHEN w.passed THEN 0 ELSE w.w_p + x.pass_p END) + o.pass_p > 0
              OR (o.files_p + (CASE WHEN w.passed THEN 0 ELSE w.w_p + x.pass_p END) = 0 AND (w.staged OR w.passed)))
  FROM walk w JOIN own x ON x.rn = w.rn JOIN own o ON o.rn = w.rn + 1),
states AS (SELECT w.*, o.pass_p, o.pass_o, o.pass_i, o.files_p, o.files_o, o.files_i FROM walk w JOIN own o USING (rn)),
consumed AS (
  SELECT v.*, (SELECT min(s.batch_id) FROM states s WHERE s.passed AND s.batch_id >= v.batch_id) AS consumed_by
  FROM verdicts v WHERE v.passed),
item_versions AS (
  SELECT id, order_id, user_id, product_id, status, created_at, returned_at, shipped_at, delivered_at, sale_price, min(batch_id) AS age
  FROM order_items WHERE file_name IN (SELECT file_name FROM consumed WHERE consumed_by IS NOT NULL) GROUP BY ALL),
newest_items AS (
  SELECT * EXCLUDE (age) FROM item_versions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY age DESC, returned_at DESC NULLS LAST, delivered_at DESC NULLS LAST, shipped_at DESC NULLS LAST, order_id DESC NULLS LAST, user_id DESC NULLS LAST, product_id DESC NULLS LAST, status DESC NULLS LAST, created_at DESC NULLS LAST, sale_price DESC NULLS LAST) = 1)
, versions AS (
  SELECT * FROM products WHERE file_name IN (SELECT file_name FROM consumed WHERE consumed_by IS NOT NULL)),
sold AS (
  SELECT i.created_at, i.sale_price, v.id AS version, v.cost, v.category
  FROM newest_items i LEFT JOIN versions v ON v.id = i.product_id
  QUALIFY row_number() OVER (PARTITION BY i.id ORDER BY
    coalesce(v.batch_id * 1000000 <= epoch_us(i.created_at), false) DESC,
    CASE WHEN v.batch_id * 1000000 <= epoch_us(i.created_at) THEN -v.batch_id ELSE v.batch_id END,
    v.file_name DESC, v.line_no DESC NULLS LAST, v.cost DESC NULLS LAST, v.category DESC NULLS LAST) = 1)
SELECT category, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS items,
       count(*) FILTER (WHERE sale_price IS NOT NULL AND version IS NOT NULL) AS priced_items,
       CAST(sum(sale_price) FILTER (WHERE version IS NOT NULL) AS DECIMAL(28,6)) AS revenue,
       CAST(sum(cost) FILTER (WHERE sale_price IS NOT NULL) AS DECIMAL(28,6)) AS cost,
       CAST(sum(sale_price - cost) AS DECIMAL(28,6)) AS profit
FROM sold GROUP BY 1, 2
