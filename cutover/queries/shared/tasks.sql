-- One task per owner and step of its type.
-- uses: owners
SELECT worked_on || '_' || id_task AS id_task, task_template.id_task AS step,
       description, type_task, worked_on, related_to, scrum_team
FROM owners JOIN task_template USING (type_task)
