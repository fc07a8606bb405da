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
FROM g), ck AS (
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
o AS (SELECT order_date, total_revenue AS order_revenue FROM ok WHERE order_date IS NOT NULL),
c AS (SELECT order_date, CAST(sum(daily_revenue) AS DECIMAL(38,2)) AS category_revenue FROM ck WHERE order_date IS NOT NULL GROUP BY 1)
SELECT coalesce(o.order_date, c.order_date) AS order_date, o.order_revenue, c.category_revenue,
       CAST(c.category_revenue - o.order_revenue AS DECIMAL(38,2)) AS difference
FROM o FULL JOIN c ON o.order_date = c.order_date
