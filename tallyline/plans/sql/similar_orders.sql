WITH basket AS (
  SELECT o.id, o.created_at::DATE AS day, list(DISTINCT item_code) AS items
  FROM purchase_order o JOIN purchase_order_line_item l ON l.purchase_order_id = o.id
  GROUP BY ALL HAVING count(*) >= 4
), member AS (
  SELECT id, day, len(items) AS n, unnest(items) AS item_code FROM basket
)
SELECT a.id AS order_a, b.id AS order_b, count(*) AS shared_items,
       count(*) / (a.n + b.n - count(*)) AS similarity, abs(a.day - b.day)::INT AS days_apart
FROM member a JOIN member b ON a.item_code = b.item_code AND a.id < b.id AND abs(a.day - b.day) <= 30
GROUP BY a.id, b.id, a.n, b.n, a.day, b.day HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
