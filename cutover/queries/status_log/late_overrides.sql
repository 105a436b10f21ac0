-- uses: latest_status
WITH newest AS (
    SELECT * FROM distinct_updates
    WHERE reported_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY task ORDER BY reported_at DESC, batch_seq DESC, row_seq DESC) = 1
)
SELECT task, winner.status, winner.batch_seq, winner.row_seq, newest.status AS newest_status,
       (epoch_us(newest.reported_at) - epoch_us(winner.reported_at)) // 1000000 AS seconds_behind
FROM distinct_updates winner
SEMI JOIN latest_status USING (batch_seq, row_seq)
JOIN newest USING (task)
WHERE winner.reported_at < newest.reported_at AND winner.status IS DISTINCT FROM newest.status
