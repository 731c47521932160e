-- uses: ordered_item, billed_line
WITH suspect AS (
  SELECT invoice_id, purchase_order_id AS named_order_id, count(*) AS line_count,
         count(*) - count(p.id) AS unordered_lines
  FROM billed_line LEFT JOIN ordered_item p USING (purchase_order_id, item_code)
  GROUP BY ALL HAVING unordered_lines >= 2 AND 2 * unordered_lines > line_count
), fit AS (
  SELECT invoice_id, o.id, o.created_at, count(*) FILTER (p.unit_price = b.unit_price) AS agreeing
  FROM suspect JOIN billed_line b USING (invoice_id) JOIN ordered_item p USING (item_code)
  JOIN purchase_order o ON o.id = p.purchase_order_id AND o.created_at <= b.invoiced_at
  GROUP BY invoice_id, o.id, o.created_at, line_count HAVING count(*) = line_count
)
SELECT invoice_id, named_order_id, line_count, unordered_lines, count(id) AS candidates,
       first(id ORDER BY agreeing DESC, created_at DESC, id) AS suggested_order_id, max(agreeing) AS equal_prices
FROM suspect LEFT JOIN fit USING (invoice_id) GROUP BY ALL
