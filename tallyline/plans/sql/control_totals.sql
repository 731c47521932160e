-- uses: ordered_item
SELECT date_trunc('month', l.created_at)::DATE AS month_start,
       CASE WHEN i.id IS NULL THEN 'NO_INVOICE' WHEN o.id IS NULL THEN 'NO_ORDER'
            WHEN p.id IS NULL THEN 'UNORDERED' ELSE 'RECONCILED' END AS bucket,
       count(*) AS line_count, count(DISTINCT invoice_id) AS invoice_count,
       sum(l.total_price)::DECIMAL(18,2) AS amount
FROM invoice_line_item l
LEFT JOIN invoice i ON i.id = l.invoice_id
LEFT JOIN purchase_order o ON o.id = i.purchase_order_id
LEFT JOIN ordered_item p ON p.purchase_order_id = o.id AND p.item_code = l.item_code
GROUP BY ALL
