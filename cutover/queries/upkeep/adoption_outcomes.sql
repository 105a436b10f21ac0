-- What adopting the default draft does to each task. The step's JSON stands for its custom fields.
-- uses: task_states, validate_template_files
WITH chosen AS (
    SELECT template_id
    FROM readable_drafts JOIN draft_steps USING (template_id)
    ANTI JOIN validate_template_files USING (template_id)
    GROUP BY template_id
    HAVING NOT bool_and(list_has_all(
        ['id_task', 'description', 'type_task', 'depends_on', 'name', 'type', 'worked_on',
         'related_to'],
        json_keys(elements[step_no])))
    ORDER BY count_if(id_task IN (SELECT id_task FROM task_template)) DESC, template_id DESC
    LIMIT 1
),
draft AS (
    SELECT id_task, description, type_task, needs AS depends_on, elements[step_no] AS step_json
    FROM chosen JOIN draft_steps USING (template_id) JOIN readable_drafts USING (template_id)
),
new_states AS (WITH task_template AS (FROM draft) FROM ({{task_states}})),
new_dependencies AS (WITH task_template AS (FROM draft) FROM ({{dependencies}})),
outcomes AS (
    SELECT new.id_task, if(old.id_task IS NULL, 'added', 'kept') AS outcome, new.status,
           (SELECT count(*) FROM new_dependencies WHERE id_task = new.id_task) AS n_prerequisites,
           step_json::VARCHAR AS step_json
    FROM new_states new
    JOIN draft ON draft.id_task = new.step
    LEFT JOIN task_states old ON old.id_task = new.id_task
    UNION ALL
    SELECT id_task, 'removed', status,
           (SELECT count(*) FROM dependencies WHERE id_task = old.id_task), NULL
    FROM task_states old ANTI JOIN new_states USING (id_task)
)
SELECT (FROM chosen) AS template_id, * FROM outcomes WHERE EXISTS (FROM chosen)
