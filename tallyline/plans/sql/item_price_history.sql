WITH flagged AS (
  SELECT *, unit_price IS DISTINCT FROM lag(unit_price) OVER by_time AS starts_period,
         row_number() OVER by_time AS place
  FROM purchase_order_line_item WINDOW by_time AS (PARTITION BY item_code ORDER BY created_at, purchase_order_id)
), stretch AS (
  SELECT item_code, period_no, unit_price, min(created_at) AS valid_from,
         count(*) AS line_count, sum(quantity)::BIGINT AS ordered_qty
  FROM (SELECT *, count(*) FILTER (starts_period) OVER (PARTITION BY item_code ORDER BY place) AS period_no
        FROM flagged)
  GROUP BY ALL
)
SELECT item_code, period_no, unit_price, valid_from, lead(valid_from) OVER w AS valid_to, line_count, ordered_qty,
       (unit_price - lag(unit_price) OVER w)::DECIMAL(18,2) AS price_change
FROM stretch WINDOW w AS (PARTITION BY item_code ORDER BY period_no)
