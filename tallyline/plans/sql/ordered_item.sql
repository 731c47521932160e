-- What has been ordered per order and item. Lines that repeat an item add up, at the unit price of the first.
SELECT purchase_order_id, item_code, min(id) AS id, sum(quantity)::INTEGER AS quantity,
       arg_min(unit_price, id) AS unit_price, sum(total_price)::DECIMAL(10,2) AS total_price
FROM purchase_order_line_item GROUP BY purchase_order_id, item_code
