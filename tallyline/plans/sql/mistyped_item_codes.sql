-- uses: ordered_item, billed_item
WITH compared AS (
  SELECT purchase_order_id, b.item_code AS billed_code, p.item_code AS code, invoiced_price AS billed_amount,
         upper(regexp_replace(b.item_code, '[^A-Za-z0-9]', '', 'g')) AS x,
         upper(regexp_replace(p.item_code, '[^A-Za-z0-9]', '', 'g')) AS y, levenshtein(x, y) AS edits
  FROM (FROM billed_item ANTI JOIN ordered_item USING (purchase_order_id, item_code)) b
  JOIN ordered_item p USING (purchase_order_id)
)
SELECT purchase_order_id, billed_code, first(code ORDER BY edits, code) AS ordered_code,
       min(edits)::INT AS distance, count(*) AS candidates, billed_amount
FROM compared WHERE x <> '' AND y <> '' AND edits <= 2 GROUP BY ALL
