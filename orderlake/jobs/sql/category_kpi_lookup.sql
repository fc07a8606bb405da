-- DuckDB reference SQL (tables registered as views under their names).
WITH ck AS (
WITH dim AS (
  SELECT id, category FROM (
    SELECT id, category,
           row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, file_name DESC, line_no DESC) AS rn
    FROM products WHERE id IS NOT NULL) WHERE rn = 1),
g AS (
  SELECT d.category, CAST(i.created_at AS DATE) AS order_date,
         count(DISTINCT i.order_id) AS n,
         count(*) FILTER (WHERE i.status = 'returned') AS back,
         CAST(round(sum(i.sale_price), 2) * 100 AS BIGINT) AS cents
  FROM order_items i LEFT JOIN dim d ON i.product_id = d.id
  GROUP BY 1, 2)
SELECT category, order_date,
       CAST(CAST(cents AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS daily_revenue,
       CASE WHEN n > 0 AND cents IS NOT NULL
            THEN CAST(CAST((2 * cents + n) // (2 * n) AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) END AS avg_order_value,
       CASE WHEN n > 0 THEN CAST(CAST((20000 * back + n) // (2 * n) AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) END AS avg_return_rate
FROM g),
new AS (SELECT * FROM ck WHERE category IS NOT NULL AND order_date IS NOT NULL AND daily_revenue IS NOT NULL AND avg_order_value IS NOT NULL AND avg_return_rate IS NOT NULL),
up AS (SELECT category, order_date, daily_revenue, avg_order_value, avg_return_rate FROM new UNION ALL
       SELECT category, order_date, daily_revenue, avg_order_value, avg_return_rate FROM prior_category_kpis p
       WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.category = p.category AND n.order_date = p.order_date))
SELECT * FROM up WHERE category = 'Knitwear' AND order_date BETWEEN DATE '2025-02-01' AND DATE '2025-04-30'
