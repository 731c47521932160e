-- uses: orphan_rows
WITH refused_invoice AS (
  SELECT child_id FROM orphan_rows WHERE child_table = 'invoice'
), copied(table_name, row_id, total_price, parent_refused, bad_line, repeated) AS (
  SELECT 'purchase_order', id, NULL::DECIMAL(10,2), false, false, false FROM purchase_order
  UNION ALL SELECT 'invoice', id, NULL, false, false, false FROM invoice
  UNION ALL SELECT 'report', id::TEXT, NULL, false, false, false FROM report
  UNION ALL
  SELECT 'purchase_order_line_item', id::TEXT, total_price, false,
         quantity::DECIMAL(28,0) * unit_price <> total_price
         OR id > min(id) OVER (PARTITION BY purchase_order_id, purchase_order_line_number),
         id > min(id) OVER (PARTITION BY purchase_order_id, item_code)
  FROM purchase_order_line_item
  UNION ALL
  SELECT 'invoice_line_item', id::TEXT, total_price, invoice_id IN (FROM refused_invoice),
         quantity::DECIMAL(28,0) * unit_price <> total_price, id > min(id) OVER (PARTITION BY invoice_id, item_code)
  FROM invoice_line_item
  UNION ALL
  SELECT 'report_invoice', id::TEXT, NULL, invoice_id IN (FROM refused_invoice)
         OR report_id::TEXT IN (SELECT child_id FROM orphan_rows WHERE child_table = 'report'), false,
         id > min(id) OVER (PARTITION BY report_id, invoice_id)
  FROM report_invoice
)
SELECT table_name,
       CASE WHEN child_id IS NOT NULL THEN 'ORPHAN' WHEN parent_refused THEN 'PARENT_REFUSED'
            WHEN bad_line THEN 'BAD_LINE' WHEN repeated THEN 'REPEATED_KEY' ELSE 'LOADED' END AS outcome,
       count(*) AS row_count, sum(total_price)::DECIMAL(18,2) AS amount
FROM copied
LEFT JOIN (SELECT DISTINCT child_table, child_id FROM orphan_rows) ON child_table = table_name AND child_id = row_id
GROUP BY ALL
