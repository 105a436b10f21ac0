-- uses: template_cycles
WITH RECURSIVE depths(template_id, id_task, depth) AS (
    SELECT template_id, id_task, 1
    FROM draft_steps ANTI JOIN template_cycles USING (template_id)
    WHERE id_task IS NOT NULL
    UNION
    SELECT d.template_id, d.id_task, depth + 1
    FROM depths s
    JOIN draft_dependencies d ON d.template_id = s.template_id AND d.prerequisite = s.id_task
),
indirect AS (
    SELECT d.template_id, d.id_task, c.prerequisite
    FROM draft_dependencies d
    JOIN draft_closure c ON c.template_id = d.template_id AND c.id_task = d.prerequisite
),
implied_lists AS (
    SELECT template_id, id_task, string_agg(prerequisite, '|' ORDER BY prerequisite) AS ids
    FROM (FROM draft_dependencies INTERSECT FROM indirect)
    GROUP BY ALL
)
SELECT template_id, id_task, max(depth) AS level_no, coalesce(ids, '') AS implied
FROM depths LEFT JOIN implied_lists USING (template_id, id_task)
GROUP BY ALL
