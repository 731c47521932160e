-- uses: soft_delete
SELECT * FROM (
  SELECT 'purchase_order' AS table_name, id AS row_id FROM purchase_order
  UNION ALL SELECT 'purchase_order_line_item', id::TEXT FROM purchase_order_line_item
  UNION ALL SELECT 'invoice', id FROM invoice
  UNION ALL SELECT 'invoice_line_item', id::TEXT FROM invoice_line_item
  UNION ALL SELECT 'report', id::TEXT FROM report
  UNION ALL SELECT 'report_invoice', id::TEXT FROM report_invoice
) ANTI JOIN soft_delete USING (table_name, row_id)
