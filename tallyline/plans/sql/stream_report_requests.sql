WITH flagged AS (
  SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY purchase_order_id ORDER BY requested_at)
                           + INTERVAL 600 SECOND AS starts_burst
  FROM (SELECT DISTINCT * FROM report_requests WHERE purchase_order_id IN (SELECT id FROM purchase_order))
), numbered AS (
  SELECT *, count(*) FILTER (starts_burst) OVER (PARTITION BY purchase_order_id ORDER BY requested_at) AS burst
  FROM flagged
)
SELECT purchase_order_id, min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
       count(*) AS request_count, max(requested_at) + INTERVAL 600 SECOND AS due_at
FROM numbered GROUP BY purchase_order_id, burst
