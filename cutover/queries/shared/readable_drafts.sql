-- The files that hold an array of well-formed steps, with its elements.
WITH arrays AS (
    SELECT template_id, json_extract(document, '$[*]') AS elements
    FROM (SELECT *, try_cast(file_text AS JSON) AS document FROM template_files)
    WHERE json_type(document) = 'ARRAY'
      -- DuckDB accepts trailing commas, NaN and Infinity, which JSON does not have.
      AND NOT regexp_matches(
          regexp_replace(file_text, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]|nan|inf', 'i')
),
malformed AS (
    SELECT template_id
    FROM (SELECT template_id, unnest(elements) AS step FROM arrays)
    WHERE json_type(step) IS DISTINCT FROM 'OBJECT'
       OR json_type(step, '$.depends_on') NOT IN ('NULL', 'ARRAY')
       OR list_has_any(
              json_type(step, ['$.id_task', '$.description', '$.type_task'])
                  || json_type(step, '$.depends_on[*]'),
              ['BOOLEAN', 'DOUBLE', 'ARRAY', 'OBJECT'])
)
SELECT * FROM arrays ANTI JOIN malformed USING (template_id)
