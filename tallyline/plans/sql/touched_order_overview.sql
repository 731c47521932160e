-- Each order that the run touches, summarized over its old and new documents together.
-- uses: billed_line, accepted_order_line, accepted_invoice_line
WITH ordered AS (
  SELECT * FROM purchase_order_line_item WHERE purchase_order_id IN (SELECT id FROM purchase_order)
  UNION ALL BY NAME SELECT * FROM accepted_order_line
), billed AS (
  SELECT purchase_order_id, item_code, sum(quantity) AS billed_qty, sum(total_price) AS billed_price
  FROM (SELECT * FROM billed_line UNION ALL BY NAME SELECT * FROM accepted_invoice_line)
  GROUP BY purchase_order_id, item_code, description
), touched AS (
  SELECT purchase_order_id, bool_or(kind = 'purchase_order') AS is_new,
         count(*) FILTER (kind = 'invoice') AS new_invoices,
         new_invoices + (SELECT count(*) FROM invoice i WHERE i.purchase_order_id = d.purchase_order_id)
           AS linked_invoices
  FROM accepted_document d GROUP BY purchase_order_id
)
SELECT purchase_order_id, is_new, new_invoices, linked_invoices,
       coalesce(sum(total_price), 0) AS ordered_total, coalesce(sum(billed_price), 0) AS invoiced_total,
       invoiced_total - ordered_total AS total_variance,
       count(*) FILTER (quantity IS DISTINCT FROM billed_qty) AS mismatch_count
FROM touched LEFT JOIN ordered USING (purchase_order_id) LEFT JOIN billed USING (purchase_order_id, item_code)
GROUP BY purchase_order_id, is_new, new_invoices, linked_invoices
