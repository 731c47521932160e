-- Each file of the decoded inbox with its own fault, and its reason against the store.
-- uses: sheet_document
WITH alone AS (
  SELECT file_name, arrived_at, f.kind, document_id, purchase_order_id, total_amount,
         CASE WHEN header IS NULL THEN 'UNREADABLE'
              WHEN file_name NOT IN (SELECT file_name FROM sheet_rows) THEN 'NO_DATA'
              WHEN NOT regexp_matches(file_name, '^(PurchaseOrder|Invoice)') THEN 'BAD_FILE_NAME'
              WHEN f.kind IS NULL THEN 'UNKNOWN_HEADER'
              ELSE d.reason END AS fault,
         if(f.kind = 'invoice', document_id IN (SELECT id FROM invoice),
            document_id IN (SELECT id FROM purchase_order)) AS is_stored
  FROM sheet_kind f LEFT JOIN sheet_document d USING (file_name)
), placed AS (
  SELECT *, coalesce(fault, CASE WHEN purchase_order_id NOT IN (
              SELECT id FROM purchase_order
              UNION SELECT document_id FROM alone WHERE kind = 'purchase_order' AND fault IS NULL
            ) THEN 'UNKNOWN_PO' END) AS obstacle
  FROM alone
)
SELECT *, coalesce(obstacle, CASE WHEN is_stored OR row_number() OVER (
            PARTITION BY kind, document_id, obstacle
            ORDER BY NOT starts_with(file_name, 'PurchaseOrder'), arrived_at, file_name
          ) > 1 THEN 'DUPLICATE_DOCUMENT' END) AS reason
FROM placed
