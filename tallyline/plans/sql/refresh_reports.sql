-- uses: order_summary
WITH billed_before AS (
  SELECT purchase_order_id, item_code, sum(total_price) AS billed
  FROM billed_line WHERE invoiced_at < TIMESTAMP '2025-12-01' GROUP BY purchase_order_id, item_code, description
), earlier AS (
  SELECT purchase_order_id, sum(coalesce(billed, 0) - total_price) AS variance
  FROM purchase_order_line_item LEFT JOIN billed_before USING (purchase_order_id, item_code) GROUP BY ALL
)
SELECT s.purchase_order_id,
       CASE WHEN o.created_at >= TIMESTAMP '2025-12-01' THEN 'inserted'
            WHEN o.id IN (SELECT purchase_order_id FROM invoice WHERE created_at >= TIMESTAMP '2025-12-01')
            THEN 'updated' ELSE 'kept' END AS action,
       if(o.created_at < TIMESTAMP '2025-12-01', coalesce(variance, 0), NULL)::DECIMAL(18,2) AS previous_variance,
       ordered_total, invoiced_total, total_variance, mismatch_count
FROM order_summary s
JOIN purchase_order o ON o.id = s.purchase_order_id
LEFT JOIN earlier e ON e.purchase_order_id = o.id
