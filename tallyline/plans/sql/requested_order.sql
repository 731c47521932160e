-- The stored orders that a report request names.
SELECT id AS purchase_order_id FROM purchase_order WHERE id IN (SELECT purchase_order_id FROM report_requests)
