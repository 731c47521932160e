-- The report that each stale order gets, without its id and file name.
-- uses: stale_reports, order_summary
SELECT s.purchase_order_id, state, unreported_invoices, latest_report_id AS previous_report_id,
       greatest(TIMESTAMP '2026-02-01', r.created_at + INTERVAL 1 SECOND) AS created_at,
       (SELECT count(*) FROM invoice i WHERE i.purchase_order_id = s.purchase_order_id) AS linked_invoices,
       ordered_total, invoiced_total, total_variance, mismatch_count
FROM stale_reports s JOIN order_summary USING (purchase_order_id) LEFT JOIN report r ON r.id = latest_report_id
