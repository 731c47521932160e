-- The days that each order waited for its first invoice.
SELECT o.id AS purchase_order_id, o.created_at AS ordered_at, min(i.created_at) AS billed_at,
       billed_at::DATE - o.created_at::DATE AS days
FROM purchase_order o LEFT JOIN invoice i ON i.purchase_order_id = o.id GROUP BY o.id, o.created_at
