-- DuckDB reference SQL (tables registered as views under their names).
SELECT i.order_id, i.sale_price, o.user_id, o.status, o.created_at, o.num_of_item
FROM order_items i LEFT JOIN (SELECT DISTINCT order_id, user_id, status, created_at, returned_at, shipped_at, delivered_at, num_of_item FROM shop_orders) o ON i.order_id = o.order_id
