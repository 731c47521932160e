-- uses: items_not_in_po, unit_price_discrepancies
SELECT item_code, count(*) AS disputed_lines, (sum(count(*)) OVER ())::BIGINT AS all_disputed
FROM (SELECT item_code FROM items_not_in_po UNION ALL SELECT item_code FROM unit_price_discrepancies)
GROUP BY item_code QUALIFY disputed_lines * 5000 >= all_disputed
