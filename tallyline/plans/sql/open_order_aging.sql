-- uses: billed_line
WITH billed AS (
  SELECT purchase_order_id, item_code, sum(quantity)::BIGINT AS billed_qty
  FROM billed_line WHERE invoiced_at < TIMESTAMP '2026-01-01' GROUP BY ALL
)
SELECT o.id AS purchase_order_id, count(*) AS open_lines,
       sum((quantity - coalesce(billed_qty, 0)) * unit_price)::DECIMAL(38,2) AS open_value,
       (DATE '2026-01-01' - o.created_at::DATE)::INT AS age_days,
       CASE WHEN age_days <= 30 THEN '0-30' WHEN age_days <= 60 THEN '31-60'
            WHEN age_days <= 90 THEN '61-90' ELSE '91+' END AS age_band,
       (SELECT max(i.created_at) FROM invoice i
        WHERE i.purchase_order_id = o.id AND i.created_at < TIMESTAMP '2026-01-01') AS last_invoiced_at
FROM purchase_order_line_item p LEFT JOIN billed USING (purchase_order_id, item_code)
JOIN purchase_order o ON o.id = p.purchase_order_id
WHERE o.created_at < TIMESTAMP '2026-01-01' AND quantity > coalesce(billed_qty, 0)
GROUP BY o.id, o.created_at
