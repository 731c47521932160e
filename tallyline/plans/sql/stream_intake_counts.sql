-- uses: sheet_kind
SELECT date_trunc('hour', arrived_at) AS hour_start,
       if(header IS NULL, 'unreadable', coalesce(f.kind, 'unknown')) AS kind, count(*) AS file_count,
       count(*) FILTER (NOT regexp_matches(file_name, '^(PurchaseOrder|Invoice)')) AS bad_names,
       count(*) FILTER (f.kind = 'purchase_order' AND starts_with(file_name, 'Invoice')
                        OR f.kind = 'invoice' AND starts_with(file_name, 'PurchaseOrder')) AS swapped_names
FROM sheet_kind f GROUP BY 1, 2
