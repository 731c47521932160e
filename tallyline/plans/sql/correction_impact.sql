-- uses: order_summary, update_lines
WITH billed AS (
  SELECT i.purchase_order_id AS document_id, item_code, sum(quantity) AS billed_qty, sum(total_price) AS billed_price
  FROM update_lines l JOIN invoice i ON l.line_kind = 'invoice' AND i.id = l.document_id
  GROUP BY i.purchase_order_id, item_code, description
), revised AS (
  SELECT document_id AS purchase_order_id, sum(total_price) AS ordered, coalesce(sum(billed_price), 0) AS invoiced,
         count(*) FILTER (quantity IS DISTINCT FROM billed_qty) AS mismatches
  FROM update_lines LEFT JOIN billed USING (document_id, item_code)
  WHERE line_kind = 'purchase_order' GROUP BY document_id
)
SELECT purchase_order_id, (ordered - ordered_total)::DECIMAL(18,2) AS ordered_change,
       (invoiced - invoiced_total)::DECIMAL(18,2) AS invoiced_change, total_variance AS variance_before,
       (invoiced - ordered)::DECIMAL(18,2) AS variance_after,
       mismatch_count AS mismatches_before, mismatches AS mismatches_after
FROM order_summary JOIN revised USING (purchase_order_id)
WHERE ordered <> ordered_total OR invoiced <> invoiced_total OR mismatches <> mismatch_count
