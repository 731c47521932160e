-- uses: billed_item
SELECT month_start, item_code,
       (row_number() OVER (PARTITION BY month_start ORDER BY excess_amount DESC, item_code))::INT AS item_rank,
       excess_amount, overbilled_lines
FROM (
  SELECT date_trunc('month', created_at)::DATE AS month_start, item_code,
         sum(invoiced_price - total_price)::DECIMAL(18,2) AS excess_amount, count(*) AS overbilled_lines
  FROM purchase_order_line_item JOIN billed_item USING (purchase_order_id, item_code)
  WHERE invoiced_price > total_price GROUP BY ALL
)
QUALIFY item_rank <= 20
