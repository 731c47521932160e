-- The invoice lines that the run stores, without their ids.
-- uses: accepted_document
SELECT document_id AS invoice_id, item_code, purchase_order_id, description, quantity, unit_price, total_price,
       TIMESTAMP '2026-02-01' AS created_at, created_at AS updated_at
FROM sheet_line SEMI JOIN accepted_document USING (file_name) WHERE kind = 'invoice'
