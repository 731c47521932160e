-- uses: order_summary, items_not_in_po, po_lines_without_invoice, raw_po_lines, raw_invoice_lines
WITH shown(purchase_order_id, sheet, leading_text, numbers, trailing_text) AS (
  SELECT purchase_order_id, 1, []::TEXT[],
         [ordered_total::TEXT, invoiced_total::TEXT, total_variance::TEXT, mismatch_count::TEXT], []::TEXT[]
  FROM order_summary
  UNION ALL
  SELECT purchase_order_id, 2, [purchase_order_id, item_code],
         [ordered_qty::TEXT, invoiced_qty::TEXT, qty_variance::TEXT,
          ordered_price::TEXT, invoiced_price::TEXT, price_variance::TEXT], [status]
  FROM reconciliation
  UNION ALL
  SELECT purchase_order_id, 3, [invoice_id, item_code, description],
         [quantity::TEXT, unit_price::TEXT, total_price::TEXT], []
  FROM items_not_in_po
  UNION ALL
  SELECT purchase_order_id, 4, [purchase_order_id, item_code, description],
         [ordered_qty::TEXT, unit_price::TEXT, total_price::TEXT], []
  FROM po_lines_without_invoice
  UNION ALL
  SELECT purchase_order_id, 5, [purchase_order_id, po_line::TEXT, item_code, description],
         [ordered_qty::TEXT, unit_price::TEXT, total_price::TEXT], []
  FROM raw_po_lines
  UNION ALL
  SELECT purchase_order_id, 6, [purchase_order_id, item_code, description],
         [invoiced_qty::TEXT, unit_price::TEXT, total_price::TEXT], [invoice_id]
  FROM raw_invoice_lines
), written AS (
  SELECT purchase_order_id, sheet, array_to_string(
           list_transform(leading_text,
                          lambda v, i: if(sheet = 5 AND i = 2, v, '"' || replace(v, '"', '""') || '"'))
           || list_transform(numbers, lambda v: coalesce(v, '--'))
           || list_transform(trailing_text, lambda v: '"' || replace(v, '"', '""') || '"'), ',') AS line
  FROM shown WHERE purchase_order_id IN (SELECT id FROM purchase_order)
)
SELECT purchase_order_id, count(*) AS row_count,
       sha256(string_agg(line || chr(10), '' ORDER BY sheet, line)) AS data_hash
FROM written GROUP BY purchase_order_id
