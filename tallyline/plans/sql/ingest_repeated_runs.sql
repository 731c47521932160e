-- uses: file_verdict
WITH seen AS (
  SELECT *, 1 + (arrived_at >= TIMESTAMP '2026-01-11')::INT + (arrived_at >= TIMESTAMP '2026-01-21')::INT AS first_run
  FROM file_verdict
), known AS (
  SELECT purchase_order_id, min(run) AS known_run FROM (
    SELECT id AS purchase_order_id, 1 AS run FROM purchase_order
    UNION ALL SELECT document_id, first_run FROM seen WHERE kind = 'purchase_order' AND fault IS NULL
  ) GROUP BY ALL
), ready AS (
  SELECT *, if(fault IS NULL AND known_run IS NOT NULL, greatest(first_run, known_run), NULL) AS ready_run
  FROM seen LEFT JOIN known USING (purchase_order_id)
), decided AS (
  SELECT *, CASE WHEN NOT is_stored AND row_number() OVER (
              PARTITION BY kind, document_id
              ORDER BY ready_run NULLS LAST, NOT starts_with(file_name, 'PurchaseOrder'), arrived_at, file_name
            ) = 1 THEN ready_run END AS accepted_run
  FROM ready
), ended AS (
  SELECT *, coalesce(fault, CASE WHEN ready_run IS NULL THEN 'UNKNOWN_PO'
                                 WHEN accepted_run IS NULL THEN 'DUPLICATE_DOCUMENT' END) AS last_reason
  FROM decided
)
SELECT file_name, first_run, accepted_run, coalesce(accepted_run, 3) - first_run + 1 AS attempts,
       if(ready_run > first_run, 'UNKNOWN_PO', last_reason) AS first_reason, last_reason
FROM ended
