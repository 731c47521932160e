-- The documents that a stream over the decoded inbox stores: of each number, the file that is ready first.
-- uses: file_verdict
SELECT v.kind, v.document_id, v.purchase_order_id, file_name,
       greatest(arrived_at, (
         SELECT min(o.arrived_at) FROM file_verdict o
         WHERE o.kind = 'purchase_order' AND o.document_id = v.purchase_order_id
           AND o.fault IS NULL AND NOT o.is_stored)) AS accepted_at,
       line_count, v.total_amount
FROM file_verdict v JOIN sheet_document USING (file_name) WHERE obstacle IS NULL AND NOT is_stored
QUALIFY row_number() OVER (PARTITION BY v.kind, v.document_id ORDER BY accepted_at, arrived_at, file_name) = 1
