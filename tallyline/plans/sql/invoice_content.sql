-- Each invoice that has lines, with the sorted list of what it bills.
-- uses: billed_line
SELECT invoice_id, purchase_order_id, invoiced_at, list((item_code, quantity, unit_price) ORDER BY item_code) AS lines,
       count(*) AS line_count, sum(total_price)::DECIMAL(18,2) AS amount
FROM billed_line GROUP BY ALL
