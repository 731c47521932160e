SELECT 'purchase_order_line_item' AS child_table, id::TEXT AS child_id,
       'purchase_order' AS parent_table, purchase_order_id AS missing_id
FROM purchase_order_line_item WHERE purchase_order_id NOT IN (SELECT id FROM purchase_order)
UNION ALL SELECT 'invoice', id, 'purchase_order', purchase_order_id
FROM invoice WHERE purchase_order_id NOT IN (SELECT id FROM purchase_order)
UNION ALL SELECT 'report', id::TEXT, 'purchase_order', purchase_order_id
FROM report WHERE purchase_order_id NOT IN (SELECT id FROM purchase_order)
UNION ALL SELECT 'invoice_line_item', id::TEXT, 'invoice', invoice_id
FROM invoice_line_item WHERE invoice_id NOT IN (SELECT id FROM invoice)
UNION ALL SELECT 'report_invoice', id::TEXT, 'invoice', invoice_id
FROM report_invoice WHERE invoice_id NOT IN (SELECT id FROM invoice)
UNION ALL SELECT 'report_invoice', id::TEXT, 'report', report_id::TEXT
FROM report_invoice WHERE report_id NOT IN (SELECT id FROM report)
