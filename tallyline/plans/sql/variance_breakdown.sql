-- uses: ordered_item, billed_item
SELECT o.id AS purchase_order_id,
       coalesce(sum(invoiced_qty * unit_price - total_price), 0)::DECIMAL(38,2) AS quantity_effect,
       coalesce(sum(invoiced_price - invoiced_qty * unit_price), 0)::DECIMAL(38,2) AS price_effect,
       coalesce(sum(invoiced_price) FILTER (quantity IS NULL), 0)::DECIMAL(38,2) AS unordered_effect,
       coalesce(sum(-total_price) FILTER (invoiced_qty IS NULL), 0)::DECIMAL(38,2) AS unbilled_effect,
       quantity_effect + price_effect + unordered_effect + unbilled_effect AS total_variance
FROM purchase_order o
LEFT JOIN (SELECT * FROM ordered_item FULL JOIN billed_item USING (purchase_order_id, item_code)) m
  ON m.purchase_order_id = o.id
GROUP BY o.id
