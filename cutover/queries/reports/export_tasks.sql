-- Every format gives the report back unchanged.
-- uses: task_report
SELECT unnest(['parquet', 'json', 'csv']) AS file_format, * FROM task_report
