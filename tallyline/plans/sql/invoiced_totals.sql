-- uses: billed_line
SELECT purchase_order_id, item_code, description, count(*) AS invoice_count,
       sum(quantity)::BIGINT AS invoiced_qty, sum(total_price)::DECIMAL(18,2) AS invoiced_price
FROM billed_line GROUP BY ALL
