-- Both line tables as one.
SELECT 'purchase_order' AS line_kind, id AS line_id, purchase_order_id AS document_id, item_code, description,
       quantity, unit_price, total_price, created_at, updated_at
FROM purchase_order_line_item
UNION ALL
SELECT 'invoice', id, invoice_id, item_code, description, quantity, unit_price, total_price, created_at, updated_at
FROM invoice_line_item
