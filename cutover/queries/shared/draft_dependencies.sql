-- The distinct dependencies of named steps on defined steps.
-- uses: draft_steps
SELECT DISTINCT entry.*
FROM (SELECT template_id, id_task, unnest(needs) AS prerequisite FROM draft_steps) entry
JOIN draft_steps earlier
    ON earlier.template_id = entry.template_id AND earlier.id_task = entry.prerequisite
WHERE entry.id_task IS NOT NULL
