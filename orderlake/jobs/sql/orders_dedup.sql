-- DuckDB reference SQL (tables registered as views under their names).
SELECT DISTINCT * FROM (SELECT order_id, user_id, status, created_at, returned_at, shipped_at, delivered_at, num_of_item FROM shop_orders UNION ALL SELECT order_id, user_id, status, created_at, returned_at, shipped_at, delivered_at, num_of_item FROM pending_orders)
