-- uses: reconciliation
SELECT o.id AS purchase_order_id,
       coalesce(sum(ordered_price), 0)::DECIMAL(18,2) AS ordered_total,
       coalesce(sum(invoiced_price), 0)::DECIMAL(18,2) AS invoiced_total,
       (invoiced_total - ordered_total)::DECIMAL(18,2) AS total_variance,
       count(*) FILTER (ordered_qty IS DISTINCT FROM invoiced_qty) AS mismatch_count
FROM purchase_order o LEFT JOIN reconciliation r ON r.purchase_order_id = o.id
GROUP BY o.id
