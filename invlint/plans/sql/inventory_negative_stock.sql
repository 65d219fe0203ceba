-- Stock lines whose quantity reads below zero.
WITH q AS ({{stock_quantities}})
SELECT inventory_line_id, product_id, product_name, sku, location_id, location_name, quantity_on_hand,
       'Negative stock quantity' AS issue_description
FROM q WHERE quantity_on_hand < 0
