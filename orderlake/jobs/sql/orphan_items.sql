-- DuckDB reference SQL (tables registered as views under their names).
SELECT id, order_id, sale_price, batch_id, file_name, line_no FROM order_items i
WHERE i.order_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM (SELECT order_id FROM shop_orders UNION ALL SELECT order_id FROM pending_orders) o WHERE o.order_id = i.order_id)
