-- uses: sheet_cell
SELECT file_name, row_idx, label AS column_name,
       CASE WHEN cell_text IS NULL THEN 'BLANK'
            WHEN (is_integer OR is_money) AND number IS NULL THEN 'NOT_A_NUMBER'
            WHEN is_integer AND number % 1 <> 0 OR is_money AND number % 0.01 <> 0 THEN 'FRACTION'
            WHEN is_integer AND number NOT BETWEEN -2147483648 AND 2147483647
                 OR is_money AND abs(number) > 99999999.99 THEN 'OUT_OF_RANGE'
            WHEN label = 'PO Line' AND number <> place THEN 'OUT_OF_SEQUENCE'
            WHEN i = 7 AND quantity::DECIMAL(28,0) * unit_price <> total_price THEN 'TOTAL_MISMATCH'
            WHEN label LIKE '% Number' AND cell_text <> first_value(cell_text IGNORE NULLS)
                 OVER (PARTITION BY file_name, i ORDER BY row_idx) THEN 'NUMBER_DIFFERS'
            WHEN i = 3 AND row_idx > min(row_idx) OVER (PARTITION BY file_name, i, cell_text) THEN 'REPEATED_ITEM'
       END AS defect
FROM sheet_cell QUALIFY defect IS NOT NULL
