-- Each step with all that it depends on, at any depth.
-- uses: draft_dependencies
WITH RECURSIVE behind(template_id, id_task, prerequisite) AS (
    FROM draft_dependencies
    UNION
    SELECT b.template_id, b.id_task, d.prerequisite
    FROM behind b
    JOIN draft_dependencies d ON d.template_id = b.template_id AND d.id_task = b.prerequisite
)
SELECT * FROM behind
