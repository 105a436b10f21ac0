-- uses: tasks, status_history
WITH standing AS (
    SELECT task, min(reported_at) AS since, (SELECT max(reported_at) FROM status_updates) AS now
    FROM status_history h JOIN distinct_updates USING (task)
    WHERE is_current AND h.status = 'committed' AND [batch_seq, row_seq] >= [from_batch, from_row]
    GROUP BY task
)
SELECT id_task, type_task, worked_on, since::DATE AS committed_on,
       ((epoch_us(now) - epoch_us(since)) // 86400000000)::INT AS days_open
FROM standing JOIN tasks ON task = id_task
WHERE since < now - INTERVAL 14 DAY
