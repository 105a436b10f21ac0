-- uses: latest_status
SELECT task, status, batch_seq, row_seq FROM latest_status
