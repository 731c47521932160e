-- uses: file_verdict
WITH named AS (
  SELECT file_name, document_id FROM sheet_line WHERE document_id IS NOT NULL GROUP BY file_name, document_id
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, document_id) = 1
), faulty AS (
  SELECT file_name, kind, reason, arrived_at, n.document_id
  FROM file_verdict LEFT JOIN named n USING (file_name) WHERE reason NOT IN ('UNKNOWN_PO', 'DUPLICATE_DOCUMENT')
)
SELECT f.file_name, f.kind, f.reason, f.document_id,
       CASE WHEN f.document_id IS NULL THEN 'UNIDENTIFIED'
            WHEN if(f.kind = 'invoice', f.document_id IN (SELECT id FROM invoice),
                    f.document_id IN (SELECT id FROM purchase_order)) THEN 'ALREADY_STORED'
            WHEN a.file_name IS NOT NULL THEN 'REPLACED'
            WHEN EXISTS (SELECT 1 FROM file_verdict w
                         WHERE w.reason = 'UNKNOWN_PO' AND w.kind = f.kind AND w.document_id = f.document_id)
            THEN 'WAITING' ELSE 'OUTSTANDING' END AS state,
       a.file_name AS accepted_file, (a.arrived_at::DATE - f.arrived_at::DATE)::INTEGER AS delay_days,
       if(f.document_id IS NULL, NULL, count(*) OVER (PARTITION BY f.kind, f.document_id)) AS failed_attempts
FROM faulty f
LEFT JOIN (FROM file_verdict WHERE reason IS NULL) a ON a.kind = f.kind AND a.document_id = f.document_id
