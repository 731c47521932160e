WITH covered AS (
  SELECT DISTINCT r.id AS report_id, i.id AS invoice_id
  FROM report r JOIN report_invoice k ON k.report_id = r.id
  JOIN invoice i ON i.id = k.invoice_id AND i.purchase_order_id = r.purchase_order_id
), billed AS (
  SELECT report_id, item_code, sum(quantity) AS billed_qty, sum(total_price) AS billed_price
  FROM covered JOIN invoice_line_item USING (invoice_id) GROUP BY report_id, item_code, description
), rebuilt AS (
  SELECT r.id AS report_id, r.purchase_order_id, r.created_at,
         (SELECT count(*) FROM covered c WHERE c.report_id = r.id) AS invoice_count,
         coalesce(sum(total_price), 0)::DECIMAL(18,2) AS ordered_total,
         coalesce(sum(billed_price), 0)::DECIMAL(18,2) AS invoiced_total,
         (invoiced_total - ordered_total)::DECIMAL(18,2) AS total_variance,
         count(*) FILTER (quantity IS DISTINCT FROM billed_qty) AS mismatch_count
  FROM report r LEFT JOIN purchase_order_line_item p USING (purchase_order_id)
  LEFT JOIN billed b ON b.report_id = r.id AND b.item_code = p.item_code
  GROUP BY r.id, r.purchase_order_id, r.created_at
)
SELECT * EXCLUDE (created_at), (total_variance - lag(total_variance)
         OVER (PARTITION BY purchase_order_id ORDER BY created_at, report_id))::DECIMAL(18,2) AS variance_change
FROM rebuilt
