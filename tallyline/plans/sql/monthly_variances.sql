-- All absolute money variances of each month and direction, ascending.
-- uses: billed_item
SELECT date_trunc('month', created_at)::DATE AS month_start,
       if(invoiced_price > total_price, 'over', 'under') AS direction,
       list_sort(list(abs(invoiced_price - total_price))) AS variances
FROM purchase_order_line_item JOIN billed_item USING (purchase_order_id, item_code)
WHERE invoiced_price <> total_price GROUP BY ALL
