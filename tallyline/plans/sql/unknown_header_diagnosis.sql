-- uses: sheet_kind
WITH layout AS (
  SELECT min(file_name) AS first_file, header, count(*) AS file_count,
         list_transform(header, lambda v: translate(
           trim(coalesce(v, ''), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS labels
  FROM sheet_kind WHERE kind IS NULL AND len(header) > 0 GROUP BY ALL
), accepted AS (
  SELECT *, list_transform(spelled, lambda v: lower(v)) AS expected FROM (VALUES
    ('purchase_order',
     ['PO Number', 'PO Line', 'Item Code', 'Description', 'Ordered Qty', 'Unit Price', 'Total Amount']),
    ('invoice',
     ['Invoice Number', 'PO Number', 'Item Code', 'Description', 'Invoiced Qty', 'Unit Price', 'Total Amount'])
  ) t(nearest_kind, spelled)
)
SELECT first_file, header, file_count, nearest_kind,
       list_filter(spelled, lambda v: NOT list_contains(labels, lower(v))) AS missing_labels,
       len(list_filter(labels, lambda v: NOT list_contains(expected, v)))::INT AS extra_count,
       CASE WHEN labels = expected THEN 'SPELLING'
            WHEN list_sort(labels) = list_sort(expected) THEN 'ORDER' ELSE 'COLUMNS' END AS problem
FROM layout, accepted
QUALIFY row_number() OVER (PARTITION BY first_file ORDER BY len(missing_labels), nearest_kind DESC) = 1
