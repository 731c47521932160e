-- uses: file_verdict, stored_line
WITH resent AS (
  SELECT v.file_name, v.kind, v.document_id, k.file_name AS kept_file,
         v.kind = 'invoice' AND v.purchase_order_id <> coalesce(k.purchase_order_id, i.purchase_order_id)
           AS order_differs
  FROM file_verdict v
  LEFT JOIN file_verdict k ON k.kind = v.kind AND k.document_id = v.document_id AND k.reason IS NULL
  LEFT JOIN invoice i ON i.id = v.document_id
  WHERE v.reason = 'DUPLICATE_DOCUMENT'
), kept AS (
  SELECT r.file_name, item_code, (description, quantity, unit_price) AS terms, total_price
  FROM resent r JOIN stored_line l ON l.line_kind = r.kind AND l.document_id = r.document_id AND kept_file IS NULL
  UNION ALL
  SELECT r.file_name, item_code, (description, quantity, unit_price), total_price
  FROM resent r JOIN sheet_line l ON l.file_name = r.kept_file
), sent AS (
  SELECT file_name, item_code, (description, quantity, unit_price) AS terms, total_price FROM sheet_line
)
SELECT file_name, kind, document_id, kept_file,
       count(*) FILTER (k.total_price IS NULL) AS added_items,
       count(*) FILTER (s.total_price IS NULL) AS removed_items,
       count(*) FILTER (s.terms <> k.terms OR s.total_price <> k.total_price) AS changed_items, order_differs,
       (sum(s.total_price) - coalesce(sum(k.total_price), 0))::DECIMAL(18,2) AS amount_change
FROM sent s FULL JOIN kept k USING (file_name, item_code) JOIN resent USING (file_name)
GROUP BY ALL
