-- uses: usable_update
WITH held AS (
  SELECT line_kind, line_id, change_id, changed_at, description, quantity, unit_price, total_price
  FROM usable_update QUALIFY change_id = max(change_id) OVER (PARTITION BY line_kind, line_id, changed_at)
  UNION ALL
  SELECT line_kind, line_id, NULL, updated_at, description, quantity, unit_price, total_price
  FROM stored_line SEMI JOIN usable_update USING (line_kind, line_id)
)
SELECT line_kind, line_id, (row_number() OVER w)::INT AS version, change_id, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, description, quantity, unit_price, total_price
FROM held WINDOW w AS (PARTITION BY line_kind, line_id ORDER BY changed_at)
