-- Positive stock at locations with is_active = 0.
WITH q AS ({{stock_quantities}})
SELECT inventory_line_id, product_id, product_name, sku, location_id, location_name, location_is_active,
       quantity_on_hand, 'Stock in inactive location' AS issue_description
FROM q WHERE quantity_on_hand > 0 AND location_is_active = 0
