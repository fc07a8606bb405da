-- DuckDB reference SQL (tables registered as views under their names).
SELECT product_id, count(*) AS items, CAST(sum(sale_price) AS DECIMAL(28,6)) AS revenue FROM order_items i
WHERE i.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.id = i.product_id)
GROUP BY product_id
