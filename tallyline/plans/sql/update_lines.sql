-- uses: stream_line_updates
SELECT *, false AS changed FROM stored_line ANTI JOIN stream_line_updates USING (line_kind, line_id)
UNION ALL
SELECT line_kind, line_id, document_id, item_code, u.description, u.quantity, u.unit_price, u.total_price,
       created_at, u.updated_at, true
FROM stored_line JOIN stream_line_updates u USING (line_kind, line_id)
