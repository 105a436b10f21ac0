-- uses: draft_closure
SELECT a.template_id, a.id_task, min(a.prerequisite) AS cycle_id, count(*)::INT AS n_steps
FROM draft_closure a
JOIN draft_closure b
    ON b.template_id = a.template_id AND b.id_task = a.prerequisite AND b.prerequisite = a.id_task
GROUP BY ALL
