-- uses: task_states
SELECT id_task, type_task, worked_on, related_to, status FROM task_states
