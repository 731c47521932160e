-- uses: file_verdict
SELECT (3 - grouping(arrival_day) - grouping(kind) - grouping(outcome))::INT AS level, arrival_day, kind, outcome,
       count(*) AS file_count, count(*) FILTER (reason IS NULL) AS accepted_files, sum(n)::BIGINT AS row_count
FROM (
  SELECT arrived_at::DATE AS arrival_day, coalesce(kind, 'unknown') AS kind, coalesce(reason, 'ACCEPTED') AS outcome,
         reason, (SELECT count(*) FROM sheet_rows r WHERE r.file_name = v.file_name) AS n
  FROM file_verdict v
)
GROUP BY ROLLUP (arrival_day, kind, outcome) HAVING count(*) > 0
