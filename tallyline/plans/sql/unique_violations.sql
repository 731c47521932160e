-- uses: sheet_line
WITH pooled(rule_name, parent_id, member, is_stored) AS (
  SELECT 'order_line', purchase_order_id, purchase_order_line_number::TEXT, true FROM purchase_order_line_item
  UNION ALL SELECT 'order_item', purchase_order_id, item_code, true FROM purchase_order_line_item
  UNION ALL SELECT 'invoice_item', invoice_id, item_code, true FROM invoice_line_item
  UNION ALL SELECT 'report_invoice', report_id::TEXT, invoice_id, true FROM report_invoice
  UNION ALL SELECT 'order_line', document_id, texts[2], false FROM sheet_line WHERE kind = 'purchase_order'
  UNION ALL SELECT if(kind = 'invoice', 'invoice_item', 'order_item'), document_id, item_code, false FROM sheet_line
)
SELECT rule_name, parent_id, member,
       count(*) FILTER (is_stored) AS stored_count, count(*) FILTER (NOT is_stored) AS incoming_count
FROM pooled WHERE parent_id IS NOT NULL AND member IS NOT NULL GROUP BY ALL HAVING count(*) > 1
