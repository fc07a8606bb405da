-- DuckDB reference SQL (tables registered as views under their names).
SELECT 'orders' AS feed, status, count(*) AS rows, coalesce(status = 'returned', false) AS counted_as_return FROM shop_orders GROUP BY status
UNION ALL
SELECT 'order_items', status, count(*), coalesce(status = 'returned', false) FROM order_items GROUP BY status
