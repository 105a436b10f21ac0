-- uses: dangling_dependencies
SELECT template_id, 0 AS step_no,
       if(elements IS NULL, 'unreadable', 'empty') AS problem, '' AS detail
FROM template_files LEFT JOIN readable_drafts USING (template_id)
WHERE coalesce(len(elements), 0) = 0
UNION ALL
SELECT template_id, step_no, 'missing_id', '' FROM draft_steps WHERE id_task IS NULL
UNION ALL
SELECT template_id, step_no, 'duplicate_id', id_task FROM draft_steps WHERE id_task IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY template_id, id_task ORDER BY step_no) > 1
UNION ALL
SELECT template_id, step_no, 'unknown_type', coalesce(type_task, '') AS detail FROM draft_steps
WHERE detail NOT IN ('SOURCE', 'PRODUCT')
UNION ALL
SELECT template_id, step_no, 'undefined_step', prerequisite FROM dangling_dependencies
