-- uses: billed_line
SELECT purchase_order_id, item_code, description, quantity AS invoiced_qty, unit_price, total_price, invoice_id,
       row_number() OVER (PARTITION BY purchase_order_id ORDER BY invoice_id, item_code) AS sheet_row
FROM billed_line
