-- The rows of order and invoice sheets. Numbers are read with up to 26 digits before the point and 12 after.
-- uses: sheet_kind
WITH parsed AS (
  SELECT file_name, kind, header, row_idx, row_number() OVER (PARTITION BY file_name ORDER BY row_idx) AS place,
         list_transform(range(1, 8), lambda i: nullif(cells[i], '')) AS texts,
         list_transform(cells, lambda v: if(
           regexp_full_match(v, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
           try_cast(trim(v) AS DECIMAL(38,12)), NULL)) AS numbers
  FROM sheet_rows JOIN sheet_kind USING (file_name) WHERE kind IS NOT NULL
)
SELECT *, texts[1] AS document_id, texts[if(kind = 'invoice', 2, 1)] AS purchase_order_id,
       texts[3] AS item_code, texts[4] AS description,
       if(numbers[5] % 1 = 0, try_cast(numbers[5] AS INTEGER), NULL) AS quantity,
       if(numbers[6] % 0.01 = 0, try_cast(numbers[6] AS DECIMAL(10,2)), NULL) AS unit_price,
       if(numbers[7] % 0.01 = 0, try_cast(numbers[7] AS DECIMAL(10,2)), NULL) AS total_price
FROM parsed
