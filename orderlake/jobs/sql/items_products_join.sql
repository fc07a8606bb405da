-- DuckDB reference SQL (tables registered as views under their names).
SELECT i.id, i.order_id, i.product_id, i.status, i.created_at, i.sale_price, d.category
FROM order_items i LEFT JOIN (
  SELECT id, category FROM (
    SELECT id, category, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, file_name DESC, line_no DESC) AS rn
    FROM products WHERE id IS NOT NULL) WHERE rn = 1) d ON i.product_id = d.id
