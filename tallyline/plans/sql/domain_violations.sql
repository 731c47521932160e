-- uses: sheet_row_defects
SELECT c.file_name, c.row_idx,
       ['document_id', if(kind = 'invoice', 'purchase_order_id', 'po_line'), 'item_code', 'description',
        'quantity', 'unit_price', 'total_price'][i] AS column_name,
       cell_text, if(defect = 'BLANK', 'NOT_NULL', 'TYPE') AS violation
FROM sheet_cell c JOIN sheet_row_defects d
  ON d.file_name = c.file_name AND d.row_idx = c.row_idx AND d.column_name = c.label
WHERE defect IN ('BLANK', 'NOT_A_NUMBER', 'FRACTION', 'OUT_OF_RANGE')
