SELECT i.id AS invoice_id, i.purchase_order_id, i.created_at,
       coalesce((SELECT list({item_code: item_code, description: description, quantity: quantity,
                              unit_price: unit_price, total_price: total_price} ORDER BY item_code)
                 FROM invoice_line_item l WHERE l.invoice_id = i.id), []) AS invoice_lines,
       coalesce((SELECT list(r.id ORDER BY r.created_at, r.id)
                 FROM (SELECT DISTINCT report_id, invoice_id FROM report_invoice) k JOIN report r ON r.id = k.report_id
                 WHERE k.invoice_id = i.id), []) AS report_ids
FROM invoice i
