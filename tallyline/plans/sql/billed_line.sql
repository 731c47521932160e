-- Invoice lines with the order and time of their invoice.
SELECT l.*, i.purchase_order_id, i.created_at AS invoiced_at
FROM invoice_line_item l JOIN invoice i ON i.id = l.invoice_id
