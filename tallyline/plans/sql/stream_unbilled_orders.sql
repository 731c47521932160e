SELECT id AS purchase_order_id, created_at AS ordered_at, created_at + INTERVAL 45 DAY AS deadline
FROM purchase_order o
WHERE deadline < TIMESTAMP '2026-01-01' AND NOT EXISTS (
  SELECT 1 FROM invoice i WHERE i.purchase_order_id = o.id AND i.created_at <= o.created_at + INTERVAL 45 DAY)
