-- uses: file_verdict
SELECT DISTINCT purchase_order_id FROM file_verdict WHERE reason IS NULL
