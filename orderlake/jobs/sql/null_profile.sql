-- DuckDB reference SQL (tables registered as views under their names).
SELECT 'products' AS feed, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls, count(*) FILTER (WHERE id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS tokens FROM products
UNION ALL
SELECT 'products' AS feed, 'category' AS column_name, count(*) AS rows, count(*) FILTER (WHERE category IS NULL) AS nulls, count(*) FILTER (WHERE category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS tokens FROM products
UNION ALL
SELECT 'products' AS feed, 'name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS nulls, count(*) FILTER (WHERE name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS tokens FROM products
UNION ALL
SELECT 'products' AS feed, 'department' AS column_name, count(*) AS rows, count(*) FILTER (WHERE department IS NULL) AS nulls, count(*) FILTER (WHERE department IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS tokens FROM products
UNION ALL
SELECT 'products' AS feed, 'brand' AS column_name, count(*) AS rows, count(*) FILTER (WHERE brand IS NULL) AS nulls, count(*) FILTER (WHERE brand IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS tokens FROM products
UNION ALL
SELECT 'products' AS feed, 'retail_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE retail_price IS NULL) AS nulls, CAST(0 AS BIGINT) AS tokens FROM products
UNION ALL
SELECT 'products' AS feed, 'cost' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cost IS NULL) AS nulls, CAST(0 AS BIGINT) AS tokens FROM products
UNION ALL
SELECT 'orders' AS feed, 'order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls, count(*) FILTER (WHERE order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS tokens FROM shop_orders
UNION ALL
SELECT 'orders' AS feed, 'user_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS nulls, count(*) FILTER (WHERE user_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS tokens FROM shop_orders
UNION ALL
SELECT 'orders' AS feed, 'status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE status IS NULL) AS nulls, count(*) FILTER (WHERE status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS tokens FROM shop_orders
UNION ALL
SELECT 'orders' AS feed, 'created_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE created_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS tokens FROM shop_orders
UNION ALL
SELECT 'orders' AS feed, 'returned_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE returned_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS tokens FROM shop_orders
UNION ALL
SELECT 'orders' AS feed, 'shipped_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE shipped_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS tokens FROM shop_orders
UNION ALL
SELECT 'orders' AS feed, 'delivered_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE delivered_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS tokens FROM shop_orders
UNION ALL
SELECT 'orders' AS feed, 'num_of_item' AS column_name, count(*) AS rows, count(*) FILTER (WHERE num_of_item IS NULL) AS nulls, CAST(0 AS BIGINT) AS tokens FROM shop_orders
UNION ALL
SELECT 'order_items' AS feed, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls, count(*) FILTER (WHERE id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS tokens FROM order_items
UNION ALL
SELECT 'order_items' AS feed, 'order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls, count(*) FILTER (WHERE order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS tokens FROM order_items
UNION ALL
SELECT 'order_items' AS feed, 'user_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS nulls, count(*) FILTER (WHERE user_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS tokens FROM order_items
UNION ALL
SELECT 'order_items' AS feed, 'product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS nulls, count(*) FILTER (WHERE product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS tokens FROM order_items
UNION ALL
SELECT 'order_items' AS feed, 'status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE status IS NULL) AS nulls, count(*) FILTER (WHERE status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS tokens FROM order_items
UNION ALL
SELECT 'order_items' AS feed, 'created_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE created_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS tokens FROM order_items
UNION ALL
SELECT 'order_items' AS feed, 'returned_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE returned_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS tokens FROM order_items
UNION ALL
SELECT 'order_items' AS feed, 'shipped_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE shipped_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS tokens FROM order_items
UNION ALL
SELECT 'order_items' AS feed, 'delivered_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE delivered_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS tokens FROM order_items
UNION ALL
SELECT 'order_items' AS feed, 'sale_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sale_price IS NULL) AS nulls, CAST(0 AS BIGINT) AS tokens FROM order_items
