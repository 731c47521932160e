-- uses: running_billed_balance, unit_price_discrepancies
SELECT i.id AS invoice_id, i.purchase_order_id, count(l.id) AS line_count,
       coalesce(sum(l.total_price), 0)::DECIMAL(18,2) AS amount, count(l.id) - count(step) AS unordered_lines,
       count(overcharge) AS wrong_price_lines, count(*) FILTER (l.quantity > 0 AND remaining_qty < 0) AS excess_lines,
       CASE WHEN line_count = 0 THEN 'EMPTY'
            WHEN unordered_lines + wrong_price_lines + excess_lines > 0 THEN 'HOLD' ELSE 'MATCHED' END AS verdict
FROM invoice i
LEFT JOIN invoice_line_item l ON l.invoice_id = i.id
LEFT JOIN running_billed_balance r ON r.invoice_id = i.id AND r.item_code = l.item_code
LEFT JOIN unit_price_discrepancies d ON d.invoice_id = i.id AND d.item_code = l.item_code
GROUP BY i.id, i.purchase_order_id
