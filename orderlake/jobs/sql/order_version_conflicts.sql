-- DuckDB reference SQL (tables registered as views under their names).
WITH v AS (SELECT order_id, user_id, status, created_at, returned_at, shipped_at, delivered_at, num_of_item, min(batch_id) AS fb, max(batch_id) AS lb FROM shop_orders WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT order_id, count(*) AS versions,
       coalesce(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)), []::VARCHAR[]) AS statuses,
       min(fb) AS first_batch, max(lb) AS last_batch
FROM v GROUP BY order_id HAVING count(*) >= 2
