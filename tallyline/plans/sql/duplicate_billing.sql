-- uses: invoice_content
SELECT invoice_id, purchase_order_id, first_value(invoice_id) OVER w AS original_invoice_id,
       (invoiced_at::DATE - (first_value(invoiced_at) OVER w)::DATE)::INT AS days_after, line_count, amount
FROM invoice_content WINDOW w AS (PARTITION BY purchase_order_id, lines ORDER BY invoiced_at, invoice_id)
QUALIFY invoice_id <> original_invoice_id
