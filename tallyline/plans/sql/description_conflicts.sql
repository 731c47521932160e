-- uses: invoiced_totals
WITH worded AS (
  SELECT purchase_order_id, item_code, b.description, invoice_count, b.description <> p.description AS differs,
         list_transform([b.description, p.description], lambda v: translate(
           regexp_replace(trim(v, ' '), ' +', ' ', 'g'),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS plain
  FROM invoiced_totals b JOIN purchase_order_line_item p USING (purchase_order_id, item_code)
)
SELECT purchase_order_id, item_code, count(*) AS billed_descriptions,
       (sum(invoice_count) FILTER (differs))::BIGINT AS differing_lines,
       first(description ORDER BY invoice_count DESC, description) FILTER (differs) AS commonest_other,
       bool_and(plain[1] = plain[2]) AS cosmetic
FROM worded GROUP BY ALL HAVING bool_or(differs)
