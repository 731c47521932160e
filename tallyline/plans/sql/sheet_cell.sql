-- The seven cells of each row of order and invoice sheets.
-- uses: sheet_line
SELECT *, header[i] AS label, texts[i] AS cell_text, numbers[i] AS number,
       label IN ('PO Line', 'Ordered Qty', 'Invoiced Qty') AS is_integer, i >= 6 AS is_money
FROM (SELECT *, unnest(range(1, 8)) AS i FROM sheet_line)
