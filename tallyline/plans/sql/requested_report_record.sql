-- The report that each requested order gains, without its id.
-- uses: requested_order
SELECT purchase_order_id, TIMESTAMP '2026-02-01' AS created_at, count(id) AS linked_invoices,
       min(id) AS first_invoice_id, max(id) AS last_invoice_id,
       1 + (SELECT count(*) FROM report r WHERE r.purchase_order_id = o.purchase_order_id) AS report_count
FROM requested_order o LEFT JOIN invoice USING (purchase_order_id) GROUP BY purchase_order_id
