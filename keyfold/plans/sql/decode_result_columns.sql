-- Result rows typed by their declared columns.
WITH c AS (
  SELECT DISTINCT ON (execution_id, ordinal) execution_id, ordinal,
         lower(regexp_extract(type, '^\s*([A-Za-z]+)', 1)) AS base,
         string_split_regex(lower(name), '[^0-9a-z]') AS w
  FROM result_columns
),
k AS (
  SELECT execution_id, ordinal, base,
         w[1] || COALESCE(array_to_string(list_transform(w[2:], lambda x: upper(x[1]) || x[2:]), ''), '') AS key
  FROM c
),
p AS (SELECT * FROM result_pages WHERE NOT (page_no = 1 AND row_no = 1)),
x AS (
  SELECT p.execution_id, p.page_no, p.row_no, k.ordinal, k.key, k.base, p.cells[k.ordinal] AS cell
  FROM p JOIN k ON k.execution_id = p.execution_id
),
f AS (
  SELECT *,
    CASE WHEN cell IS NULL OR cell = '' THEN NULL
         ELSE '"' || key || '":' || CASE
           WHEN base = 'boolean' THEN CASE WHEN cell = 'true' THEN 'true' ELSE 'false' END
           WHEN base IN ('integer','tinyint','smallint','bigint','double','float','decimal') THEN
             CASE WHEN regexp_full_match(cell, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN cell
                  ELSE CAST(TRY_CAST(cell AS DECIMAL(38,10)) AS VARCHAR) END
           WHEN base IN ('varchar','char','string') THEN to_json(cell)::VARCHAR
           WHEN base IN ('date','timestamp') THEN '"' || strftime(TRY_CAST(cell AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%gZ') || '"'
           WHEN base = 'array' THEN CASE WHEN json_valid(cell) THEN json(cell)::VARCHAR END
         END
    END AS frag,
    base NOT IN ('boolean','integer','tinyint','smallint','bigint','double','float','decimal','varchar','char','string','date','timestamp','array')
      AND cell IS NOT NULL AND cell <> '' AS bad
  FROM x
),
bad_exec AS (
  SELECT execution_id FROM f WHERE bad
  UNION SELECT execution_id FROM k GROUP BY execution_id HAVING COUNT(DISTINCT key) < COUNT(*)
),
rowsj AS (
  SELECT execution_id, page_no, row_no, '{' || COALESCE(string_agg(frag, ',' ORDER BY ordinal), '') || '}' AS json
  FROM f GROUP BY 1, 2, 3
),
allrows AS (
  SELECT p.execution_id, p.page_no, p.row_no, COALESCE(r.json, '{}') AS json
  FROM p LEFT JOIN rowsj r ON r.execution_id = p.execution_id AND r.page_no = p.page_no AND r.row_no = p.row_no
)
SELECT execution_id, page_no, row_no,
       CASE WHEN execution_id IN (SELECT execution_id FROM bad_exec) THEN NULL ELSE json END AS json,
       execution_id IN (SELECT execution_id FROM bad_exec) AS failed
FROM allrows
