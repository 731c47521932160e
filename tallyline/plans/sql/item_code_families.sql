-- uses: stored_line
WITH RECURSIVE used AS (
  SELECT DISTINCT item_code, translate(regexp_replace(trim(description, ' '), ' +', ' ', 'g'),
                                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS wording
  FROM stored_line
), linked AS (
  SELECT DISTINCT x.item_code AS a, y.item_code AS b FROM used x JOIN used y USING (wording) WHERE wording <> ''
), reached AS (
  SELECT item_code AS a, item_code AS b FROM used UNION SELECT r.a, l.b FROM reached r JOIN linked l ON l.a = r.b
)
SELECT a AS item_code, min(b) AS family_code, count(*) AS family_size FROM reached GROUP BY a
