SELECT purchase_order_id, purchase_order_line_number AS po_line, item_code, description,
       quantity AS ordered_qty, unit_price, total_price,
       row_number() OVER (PARTITION BY purchase_order_id ORDER BY po_line, item_code) AS sheet_row
FROM purchase_order_line_item
