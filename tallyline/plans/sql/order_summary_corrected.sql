-- uses: reconciliation_corrected
SELECT o.id AS purchase_order_id,
       coalesce(sum(ordered_price), 0)::DECIMAL(18,2) AS ordered_total,
       coalesce(sum(r.invoiced_price), 0)::DECIMAL(18,2) AS invoiced_total,
       (invoiced_total - ordered_total)::DECIMAL(18,2) AS total_variance,
       count(*) FILTER (status <> 'Fully Matched') AS mismatch_count,
       coalesce(sum(r.invoiced_price) FILTER (ordered_qty IS NULL), 0)::DECIMAL(18,2) AS unordered_total,
       coalesce(sum(ordered_price * (descriptions - 1)), 0)::DECIMAL(18,2) AS double_counted
FROM purchase_order o
LEFT JOIN reconciliation_corrected r ON r.purchase_order_id = o.id
LEFT JOIN billed_item b ON b.purchase_order_id = o.id AND b.item_code = r.item_code
GROUP BY o.id
