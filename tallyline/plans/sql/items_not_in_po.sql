-- uses: billed_line
SELECT purchase_order_id, invoice_id, item_code, description, quantity, unit_price, total_price
FROM billed_line ANTI JOIN purchase_order_line_item USING (purchase_order_id, item_code)
