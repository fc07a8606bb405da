-- DuckDB reference SQL (tables registered as views under their names).
WITH p AS (SELECT DISTINCT order_id, num_of_item FROM shop_orders WHERE order_id IS NOT NULL),
c AS (SELECT order_id, count(DISTINCT id) AS n FROM order_items WHERE order_id IS NOT NULL AND id IS NOT NULL GROUP BY 1)
SELECT p.order_id, p.num_of_item, coalesce(c.n, 0) AS item_ids FROM p LEFT JOIN c USING (order_id)
WHERE p.num_of_item IS NULL OR p.num_of_item <> coalesce(c.n, 0)
