-- DuckDB reference SQL (tables registered as views under their names).
SELECT id, category, name, department, brand, retail_price, cost FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, file_name DESC, line_no DESC) AS rn
  FROM products WHERE id IS NOT NULL) WHERE rn = 1
