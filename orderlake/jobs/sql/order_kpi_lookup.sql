-- DuckDB reference SQL (tables registered as views under their names).
WITH ok AS (
WITH o AS (
  SELECT DISTINCT * FROM (
    SELECT order_id, user_id, status, created_at, returned_at, shipped_at, delivered_at, num_of_item FROM shop_orders
    UNION ALL
    SELECT order_id, user_id, status, created_at, returned_at, shipped_at, delivered_at, num_of_item FROM pending_orders)),
g AS (
  SELECT CAST(o.created_at AS DATE) AS order_date,
         count(DISTINCT i.order_id) AS n,
         sum(o.num_of_item) AS sold,
         count(*) FILTER (WHERE o.status = 'returned') AS back,
         count(DISTINCT o.user_id) AS users,
         sum(i.sale_price) AS revenue
  FROM order_items i LEFT JOIN o ON i.order_id = o.order_id
  GROUP BY 1)
SELECT order_date,
       n AS total_orders,
       CAST(sold AS BIGINT) AS total_items_sold,
       CASE WHEN n > 0 THEN CAST(CAST((20000 * back + n) // (2 * n) AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) END AS return_rate,
       users AS unique_customers,
       CAST(round(revenue, 2) AS DECIMAL(28,2)) AS total_revenue
FROM g),
new AS (SELECT * FROM ok WHERE order_date IS NOT NULL AND total_orders IS NOT NULL AND total_items_sold IS NOT NULL AND return_rate IS NOT NULL AND unique_customers IS NOT NULL AND total_revenue IS NOT NULL),
up AS (SELECT order_date, total_orders, total_items_sold, return_rate, unique_customers, total_revenue FROM new UNION ALL SELECT order_date, total_orders, total_items_sold, return_rate, unique_customers, total_revenue FROM prior_order_kpis p WHERE p.order_date NOT IN (SELECT order_date FROM new))
SELECT * FROM up WHERE order_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
