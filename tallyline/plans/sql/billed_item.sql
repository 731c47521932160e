-- What has been billed per order and item, under any description.
-- uses: billed_line
SELECT purchase_order_id, item_code, count(*) AS invoice_count, count(DISTINCT description) AS descriptions,
       sum(quantity)::BIGINT AS invoiced_qty, sum(total_price)::DECIMAL(18,2) AS invoiced_price
FROM billed_line GROUP BY ALL
