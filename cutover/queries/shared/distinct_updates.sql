-- Each update once.
SELECT DISTINCT task, status, batch_seq, row_seq, reported_at FROM status_updates
