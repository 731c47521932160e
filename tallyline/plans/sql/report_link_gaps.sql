SELECT r.id AS report_id, i.id AS invoice_id, r.purchase_order_id, 'MISSING_LINK' AS problem
FROM report r JOIN invoice i ON i.purchase_order_id = r.purchase_order_id AND i.created_at <= r.created_at
WHERE NOT EXISTS (SELECT 1 FROM report_invoice k WHERE k.report_id = r.id AND k.invoice_id = i.id)
UNION
SELECT r.id, k.invoice_id, r.purchase_order_id,
       CASE WHEN i.id IS NULL THEN 'UNKNOWN_INVOICE'
            WHEN i.purchase_order_id <> r.purchase_order_id THEN 'OTHER_ORDER'
            WHEN i.created_at > r.created_at THEN 'LATER_INVOICE' END AS problem
FROM report_invoice k JOIN report r ON r.id = k.report_id LEFT JOIN invoice i ON i.id = k.invoice_id
WHERE problem IS NOT NULL
