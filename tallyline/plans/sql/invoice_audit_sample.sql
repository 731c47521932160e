-- uses: billed_line
WITH laid AS (
  SELECT invoice_id, purchase_order_id, sum(abs(total_price))::DECIMAL(18,2) AS weight,
         (sum(sum(abs(total_price))) OVER (ORDER BY invoiced_at, invoice_id))::DECIMAL(38,2) AS cumulative_weight
  FROM billed_line GROUP BY invoice_id, purchase_order_id, invoiced_at
), points AS (
  SELECT unnest(range(50000, max(cumulative_weight)::BIGINT + 1, 100000)) AS point FROM laid
)
SELECT laid.*, count(*) AS hits
FROM laid JOIN points ON point > cumulative_weight - weight AND point <= cumulative_weight GROUP BY ALL
