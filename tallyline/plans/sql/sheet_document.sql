-- Each order and invoice sheet with its numbers, its total and the first row rule that it breaks.
-- uses: document_checks
SELECT *, CASE WHEN NOT one_invoice_number THEN 'INVOICE_NUMBER_VARIES'
               WHEN NOT one_po_number THEN 'PO_NUMBER_VARIES'
               WHEN NOT lines_in_sequence THEN 'BAD_LINE_SEQUENCE'
               WHEN NOT items_unique THEN 'DUPLICATE_ITEM'
               WHEN NOT quantities_whole THEN 'QTY_NOT_INTEGER'
               WHEN NOT unit_prices_in_cents THEN 'UNIT_PRICE_SCALE'
               WHEN NOT totals_in_cents THEN 'TOTAL_SCALE'
               WHEN NOT values_in_range THEN 'OUT_OF_RANGE'
               WHEN NOT totals_match THEN 'TOTAL_MISMATCH'
               WHEN NOT values_present THEN 'MISSING_VALUE' END AS reason
FROM document_checks JOIN (
  SELECT file_name, count(*) AS line_count, min(document_id) AS document_id,
         min(purchase_order_id) AS purchase_order_id, sum(total_price) AS total_amount
  FROM sheet_line GROUP BY file_name
) USING (file_name)
