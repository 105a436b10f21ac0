-- uses: draft_steps
SELECT DISTINCT entry.*
FROM (SELECT template_id, step_no, id_task, unnest(needs) AS prerequisite FROM draft_steps) entry
ANTI JOIN draft_steps earlier
    ON earlier.template_id = entry.template_id AND earlier.id_task = entry.prerequisite
