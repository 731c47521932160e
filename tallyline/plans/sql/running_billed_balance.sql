-- uses: ordered_item, billed_line
WITH drawn AS (
  SELECT invoice_id, item_code, purchase_order_id, row_number() OVER w AS step, b.quantity,
         (sum(b.quantity) OVER w)::BIGINT AS billed_to_date, p.quantity - billed_to_date AS remaining_qty
  FROM billed_line b JOIN ordered_item p USING (purchase_order_id, item_code)
  WINDOW w AS (PARTITION BY purchase_order_id, item_code ORDER BY invoiced_at, invoice_id)
)
SELECT *, greatest(-remaining_qty, 0) - lag(greatest(-remaining_qty, 0), 1, 0)
            OVER (PARTITION BY purchase_order_id, item_code ORDER BY step) AS excess_change
FROM drawn
