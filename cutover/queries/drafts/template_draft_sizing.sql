-- uses: validate_template_files, draft_dependencies, owners
WITH steps AS (
    SELECT *, (SELECT count(*) FROM owners WHERE type_task = step.type_task) AS n_owners
    FROM draft_steps step ANTI JOIN validate_template_files USING (template_id)
),
sizes(template_id, n_tasks, n_dependencies) AS (
    SELECT template_id, n_owners, 0 FROM steps
    UNION ALL
    SELECT d.template_id, 0,
           if(a.type_task = b.type_task, a.n_owners, (SELECT count(*) FROM links))
    FROM draft_dependencies d
    JOIN steps a ON a.template_id = d.template_id AND a.id_task = d.id_task
    JOIN steps b ON b.template_id = d.template_id AND b.id_task = d.prerequisite
)
SELECT template_id, sum(n_tasks)::BIGINT AS n_tasks, sum(n_dependencies)::BIGINT AS n_dependencies
FROM sizes
GROUP BY template_id
