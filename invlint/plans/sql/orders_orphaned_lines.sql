-- Lines of Draft, Issued or Partial orders whose product is missing or inactive.
WITH lines AS (
  SELECT l.purchase_order_line_id AS line_id, 'PO' AS order_type, h.order_number, h.status, l.product_id
  FROM purchase_order_lines l JOIN purchase_orders h ON h.purchase_order_id = l.purchase_order_id
  WHERE h.status IN ('Draft', 'Issued', 'Partial')
  UNION ALL
  SELECT l.sales_order_line_id, 'SO', h.order_number, h.status, l.product_id
  FROM sales_order_lines l JOIN sales_orders h ON h.sales_order_id = l.sales_order_id
  WHERE h.status IN ('Draft', 'Issued', 'Partial')
)
SELECT lines.line_id, lines.order_type, lines.order_number, lines.status, lines.product_id,
       p.name AS product_name, p.is_active AS product_is_active,
       CASE WHEN p.product_id IS NULL THEN 'Product deleted' ELSE 'Product inactive' END AS issue_description
FROM lines LEFT JOIN products p ON p.product_id = lines.product_id
WHERE p.product_id IS NULL OR p.is_active = 0
