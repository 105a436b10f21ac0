-- One row per step of every readable draft.
-- uses: readable_drafts
SELECT template_id, step_no::INT AS step_no, step ->> 'id_task' AS id_task,
       step ->> 'description' AS description, step ->> 'type_task' AS type_task,
       list_filter(step ->> '$.depends_on[*]', lambda entry: entry IS NOT NULL) AS needs
FROM (
    SELECT template_id, unnest(elements) AS step, generate_subscripts(elements, 1) AS step_no
    FROM readable_drafts
)
