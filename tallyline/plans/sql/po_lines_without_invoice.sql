-- uses: billed_line
SELECT purchase_order_id, item_code, description, quantity AS ordered_qty, unit_price, total_price
FROM purchase_order_line_item ANTI JOIN billed_line USING (purchase_order_id, item_code)
