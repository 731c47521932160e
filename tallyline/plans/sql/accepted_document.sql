-- The documents that one run over the decoded inbox stores.
-- uses: file_verdict
SELECT v.kind, v.document_id, v.purchase_order_id, file_name, line_count, v.total_amount
FROM file_verdict v JOIN sheet_document USING (file_name) WHERE v.reason IS NULL
