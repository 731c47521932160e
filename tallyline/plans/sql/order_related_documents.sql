-- uses: billed_line, latest_report
SELECT o.id AS purchase_order_id,
       coalesce((SELECT list({line_number: purchase_order_line_number, item_code: item_code, description: description,
                              quantity: quantity, unit_price: unit_price, total_price: total_price}
                             ORDER BY purchase_order_line_number, item_code)
                 FROM purchase_order_line_item WHERE purchase_order_id = o.id), []) AS order_lines,
       (SELECT count(*) FROM invoice WHERE purchase_order_id = o.id) AS invoice_count,
       (SELECT coalesce(sum(total_price), 0)::DECIMAL(18,2) FROM billed_line WHERE purchase_order_id = o.id)
         AS billed_total,
       (SELECT max(created_at) FROM invoice WHERE purchase_order_id = o.id) AS last_invoiced_at,
       coalesce(report_count, 0) AS report_count, report_id AS latest_report_id
FROM purchase_order o LEFT JOIN latest_report r ON r.purchase_order_id = o.id
