-- Every pair of an unbilled line and an unordered item that could be taken as a substitution.
-- uses: reconciliation_corrected
SELECT purchase_order_id, o.item_code AS ordered_code, b.item_code AS billed_code,
       o.ordered_price AS ordered_amount, b.invoiced_price AS billed_amount,
       abs(ordered_amount - billed_amount) AS gap
FROM reconciliation_corrected o JOIN reconciliation_corrected b USING (purchase_order_id)
WHERE o.invoiced_qty IS NULL AND b.ordered_qty IS NULL AND ordered_amount > 0 AND 4 * gap <= ordered_amount
