-- uses: reconciliation_corrected
SELECT purchase_order_id, item_code, ordered_qty, coalesce(invoice_count, 0) AS invoice_count,
       r.invoiced_qty, r.invoiced_price, status
FROM reconciliation_corrected r LEFT JOIN billed_item USING (purchase_order_id, item_code)
WHERE ordered_qty IS NOT NULL
