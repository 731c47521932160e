WITH gone_order AS (
  SELECT id, requested_at, request_id, true AS direct
  FROM purchase_order JOIN delete_requests ON id = purchase_order_id
), gone_invoice AS (
  SELECT id, requested_at, request_id, true AS direct FROM invoice JOIN delete_requests ON id = invoice_id
  UNION ALL SELECT c.id, requested_at, request_id, false FROM invoice c JOIN gone_order p ON p.id = purchase_order_id
), gone_report AS (
  SELECT id, requested_at, request_id, true AS direct FROM report JOIN delete_requests ON id = report_id
  UNION ALL SELECT c.id, requested_at, request_id, false FROM report c JOIN gone_order p ON p.id = purchase_order_id
), gone(table_name, row_id, deleted_at, request_id, direct) AS (
  SELECT 'purchase_order', * FROM gone_order
  UNION ALL SELECT 'invoice', * FROM gone_invoice
  UNION ALL SELECT 'report', id::TEXT, requested_at, request_id, direct FROM gone_report
  UNION ALL SELECT 'purchase_order_line_item', c.id::TEXT, requested_at, request_id, false
  FROM purchase_order_line_item c JOIN gone_order p ON p.id = purchase_order_id
  UNION ALL SELECT 'invoice_line_item', c.id::TEXT, requested_at, request_id, false
  FROM invoice_line_item c JOIN gone_invoice p ON p.id = invoice_id
  UNION ALL SELECT 'report_invoice', c.id::TEXT, requested_at, request_id, false
  FROM report_invoice c JOIN gone_invoice p ON p.id = invoice_id
  UNION ALL SELECT 'report_invoice', c.id::TEXT, requested_at, request_id, false
  FROM report_invoice c JOIN gone_report p ON p.id = report_id
)
SELECT * FROM gone
QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY deleted_at, request_id, direct DESC) = 1
