-- The distinct updates that are complete, add up, and are later than the last edit of their line.
-- uses: stored_line
SELECT DISTINCT u.* FROM line_updates u JOIN stored_line l USING (line_kind, line_id)
WHERE u.description IS NOT NULL AND u.quantity::DECIMAL(28,0) * u.unit_price = u.total_price
  AND changed_at > updated_at
