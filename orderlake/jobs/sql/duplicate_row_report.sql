-- DuckDB reference SQL (tables registered as views under their names).
SELECT 'orders' AS feed, (SELECT count(*) FROM shop_orders) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, user_id, status, created_at, returned_at, shipped_at, delivered_at, num_of_item, batch_id, file_name FROM shop_orders)) AS distinct_in_file,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, user_id, status, created_at, returned_at, shipped_at, delivered_at, num_of_item FROM shop_orders)) AS distinct_content,
       (SELECT count(DISTINCT order_id) FROM shop_orders) AS distinct_keys
UNION ALL
SELECT 'order_items' AS feed, (SELECT count(*) FROM order_items) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT id, order_id, user_id, product_id, status, created_at, returned_at, shipped_at, delivered_at, sale_price, batch_id, file_name FROM order_items)) AS distinct_in_file,
       (SELECT count(*) FROM (SELECT DISTINCT id, order_id, user_id, product_id, status, created_at, returned_at, shipped_at, delivered_at, sale_price FROM order_items)) AS distinct_content,
       (SELECT count(DISTINCT id) FROM order_items) AS distinct_keys
UNION ALL
SELECT 'products' AS feed, (SELECT count(*) FROM products) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT id, category, name, department, brand, retail_price, cost, batch_id, file_name FROM products)) AS distinct_in_file,
       (SELECT count(*) FROM (SELECT DISTINCT id, category, name, department, brand, retail_price, cost FROM products)) AS distinct_content,
       (SELECT count(DISTINCT id) FROM products) AS distinct_keys
