-- The latest report of each order.
SELECT purchase_order_id, id AS report_id, count(*) OVER (PARTITION BY purchase_order_id) AS report_count
FROM report QUALIFY row_number() OVER (PARTITION BY purchase_order_id ORDER BY created_at DESC, id DESC) = 1
