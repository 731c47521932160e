-- uses: invoiced_totals
SELECT purchase_order_id, item_code, quantity AS ordered_qty, invoiced_qty,
       invoiced_qty - quantity AS qty_variance, total_price AS ordered_price, invoiced_price,
       (invoiced_price - total_price)::DECIMAL(18,2) AS price_variance,
       CASE WHEN invoiced_qty IS NULL THEN 'Item not in PO'
            WHEN invoiced_qty < quantity THEN 'Under-Invoiced'
            WHEN invoiced_qty > quantity THEN 'Over-Invoiced'
            ELSE 'Fully Matched' END AS status
FROM purchase_order_line_item LEFT JOIN invoiced_totals USING (purchase_order_id, item_code)
