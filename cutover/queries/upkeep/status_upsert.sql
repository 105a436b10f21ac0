-- uses: tasks, latest_status
SELECT id_task, status, batch_seq, row_seq FROM tasks LEFT JOIN latest_status ON task = id_task
