-- uses: file_verdict
WITH waiting AS (
  SELECT purchase_order_id, count(*) AS file_count, count(DISTINCT document_id) AS invoice_count,
         (sum(total_amount) FILTER (nth = 1))::DECIMAL(18,2) AS waiting_amount, min(arrived_at) AS waiting_since
  FROM (SELECT *, row_number() OVER (PARTITION BY purchase_order_id, document_id ORDER BY arrived_at, file_name) AS nth
        FROM file_verdict WHERE reason = 'UNKNOWN_PO')
  GROUP BY purchase_order_id
), lookalike AS (
  SELECT translate(trim(id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling,
         min(id) AS likely_order_id
  FROM (SELECT id FROM purchase_order
        UNION SELECT document_id FROM file_verdict WHERE kind = 'purchase_order' AND reason IS NULL)
  GROUP BY ALL
)
SELECT w.*, likely_order_id,
       CASE WHEN w.purchase_order_id IN (
              SELECT l.purchase_order_id FROM sheet_line l JOIN file_verdict v USING (file_name)
              WHERE l.kind = 'purchase_order' AND v.reason IS NOT NULL) THEN 'ORDER_REJECTED'
            WHEN likely_order_id IS NOT NULL THEN 'MISSPELLED' ELSE 'NEVER_SENT' END AS cause
FROM waiting w LEFT JOIN lookalike
  ON spelling = translate(trim(purchase_order_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
