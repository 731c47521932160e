-- uses: billed_line
WITH calendar AS (
  SELECT last_day(make_date(2025, month, 1)) AS month_end FROM range(1, 13) t(month)
), balance AS (
  SELECT month_end, p.unit_price,
         p.quantity - coalesce(sum(b.quantity) FILTER (b.invoiced_at::DATE <= month_end), 0)::BIGINT AS open_qty
  FROM purchase_order_line_item p LEFT JOIN billed_line b USING (purchase_order_id, item_code)
  JOIN purchase_order o ON o.id = p.purchase_order_id JOIN calendar ON o.created_at::DATE <= month_end
  GROUP BY month_end, p.id, p.quantity, p.unit_price
)
SELECT month_end, count(*) FILTER (open_qty > 0) AS open_lines, count(*) FILTER (open_qty = 0) AS settled_lines,
       count(*) FILTER (open_qty < 0) AS overbilled_lines,
       coalesce(sum(open_qty * unit_price) FILTER (open_qty > 0), 0)::DECIMAL(38,2) AS open_value,
       coalesce(sum(-open_qty * unit_price) FILTER (open_qty < 0), 0)::DECIMAL(38,2) AS overbilled_value
FROM calendar LEFT JOIN balance USING (month_end) GROUP BY month_end
