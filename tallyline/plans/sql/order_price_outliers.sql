SELECT purchase_order_id, item_code, unit_price, median_price, priced_lines
FROM purchase_order_line_item JOIN (
  SELECT item_code, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price, count(*) AS priced_lines
  FROM purchase_order_line_item WHERE unit_price > 0 GROUP BY item_code HAVING count(*) >= 5
) USING (item_code)
WHERE unit_price > 3 * median_price OR 3 * unit_price < median_price
