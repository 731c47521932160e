-- uses: usable_update
SELECT line_kind, line_id, change_id, description, quantity, unit_price, total_price, changed_at AS updated_at
FROM usable_update
QUALIFY row_number() OVER (PARTITION BY line_kind, line_id ORDER BY changed_at DESC, change_id DESC) = 1
