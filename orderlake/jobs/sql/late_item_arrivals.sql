-- DuckDB reference SQL (tables registered as views under their names).
WITH f AS (SELECT order_id, min(batch_id) AS ob FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1)
SELECT CAST((i.batch_id - f.ob) // 86400 AS BIGINT) AS lag_runs, count(*) AS items, count(DISTINCT i.order_id) AS orders
FROM order_items i JOIN f ON i.order_id = f.order_id GROUP BY 1
