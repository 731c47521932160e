SELECT r.id AS report_id, r.purchase_order_id, r.created_at AS reported_at,
       i.id AS invoice_id, i.created_at AS invoiced_at,
       (SELECT count(*) FROM invoice_line_item l WHERE l.invoice_id = i.id) AS line_count,
       (SELECT coalesce(sum(total_price), 0)::DECIMAL(18,2) FROM invoice_line_item l WHERE l.invoice_id = i.id)
         AS amount
FROM report r JOIN report_invoice k ON k.report_id = r.id JOIN invoice i ON i.id = k.invoice_id
