-- uses: reconciliation_corrected, latest_report
WITH moved AS (
  SELECT purchase_order_id, item_code, report_id, (sum(quantity) FILTER (k.id IS NOT NULL))::BIGINT AS reported_qty,
         sum(quantity)::BIGINT AS current_qty, (sum(total_price) FILTER (k.id IS NULL))::DECIMAL(18,2) AS added_amount
  FROM billed_line JOIN latest_report USING (purchase_order_id)
  LEFT JOIN (SELECT report_id, invoice_id, min(id) AS id FROM report_invoice GROUP BY ALL) k
    USING (report_id, invoice_id)
  GROUP BY ALL HAVING bool_or(k.id IS NULL)
)
SELECT m.*, CASE WHEN ordered_qty IS NULL THEN 'Item not in PO'
                 WHEN reported_qty IS NULL THEN 'Not Invoiced'
                 WHEN reported_qty < ordered_qty THEN 'Under-Invoiced'
                 WHEN reported_qty > ordered_qty THEN 'Over-Invoiced'
                 ELSE 'Fully Matched' END AS reported_status, status AS current_status
FROM moved m JOIN reconciliation_corrected USING (purchase_order_id, item_code)
