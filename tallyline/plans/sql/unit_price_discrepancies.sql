-- uses: ordered_item, billed_line
SELECT invoice_id, item_code, purchase_order_id, b.quantity, p.unit_price AS ordered_unit_price,
       b.unit_price AS invoiced_unit_price, (b.unit_price - p.unit_price)::DECIMAL(18,2) AS price_difference,
       (price_difference::DECIMAL(28,2) * b.quantity)::DECIMAL(38,2) AS overcharge
FROM billed_line b JOIN ordered_item p USING (purchase_order_id, item_code)
WHERE b.unit_price <> p.unit_price
