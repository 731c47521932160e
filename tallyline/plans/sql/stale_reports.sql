-- uses: latest_report
WITH unreported AS (
  SELECT i.* FROM invoice i LEFT JOIN latest_report r USING (purchase_order_id)
  WHERE NOT EXISTS (SELECT 1 FROM report_invoice k WHERE k.report_id = r.report_id AND k.invoice_id = i.id)
)
SELECT o.id AS purchase_order_id, if(report_id IS NULL, 'NEVER_REPORTED', 'STALE') AS state,
       report_id AS latest_report_id, count(u.id) AS unreported_invoices,
       if(report_id IS NULL, o.created_at, min(u.created_at)) AS due_since
FROM purchase_order o
LEFT JOIN latest_report r ON r.purchase_order_id = o.id
LEFT JOIN unreported u ON u.purchase_order_id = o.id
GROUP BY o.id, o.created_at, report_id HAVING report_id IS NULL OR count(u.id) > 0
