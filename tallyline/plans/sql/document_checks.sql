-- uses: sheet_line
SELECT file_name, kind,
       kind <> 'invoice' OR count(document_id) = count(*) AND count(DISTINCT document_id) = 1 AS one_invoice_number,
       count(purchase_order_id) = count(*) AND count(DISTINCT purchase_order_id) = 1 AS one_po_number,
       kind = 'invoice' OR bool_and((numbers[2] = place) IS TRUE) AS lines_in_sequence,
       count(DISTINCT coalesce(item_code, '')) = count(*) AS items_unique,
       bool_and((numbers[5] % 1 = 0) IS TRUE) AS quantities_whole,
       bool_and((numbers[6] % 0.01 = 0) IS TRUE) AS unit_prices_in_cents,
       bool_and((numbers[7] % 0.01 = 0) IS TRUE) AS totals_in_cents,
       CASE WHEN NOT bool_and(in_range) THEN false WHEN count(in_range) = count(*) THEN true END AS values_in_range,
       CASE WHEN NOT bool_and(adds_up) THEN false WHEN count(adds_up) = count(*) THEN true END AS totals_match,
       bool_and(item_code IS NOT NULL AND description IS NOT NULL) AS values_present
FROM (
  SELECT *, numbers[5] BETWEEN -2147483648 AND 2147483647
            AND abs(numbers[6]) <= 99999999.99 AND abs(numbers[7]) <= 99999999.99 AS in_range,
         (numbers[5] * 1000000)::HUGEINT * (numbers[6] * 1000000)::HUGEINT
           = (numbers[7] * 1000000)::HUGEINT * 1000000 AS adds_up
  FROM sheet_line
) GROUP BY file_name, kind
