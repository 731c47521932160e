-- The files of the decoded inbox, with the kind that their header shows.
SELECT *, CASE
  WHEN header = ['PO Number', 'PO Line', 'Item Code', 'Description', 'Ordered Qty', 'Unit Price', 'Total Amount']
  THEN 'purchase_order'
  WHEN header = ['Invoice Number', 'PO Number', 'Item Code', 'Description', 'Invoiced Qty', 'Unit Price',
                 'Total Amount']
  THEN 'invoice' END AS kind
FROM sheet_files
