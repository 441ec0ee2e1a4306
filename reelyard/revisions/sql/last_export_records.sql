-- uses: rated_records
SELECT * FROM rated_records WHERE source = 'export' QUALIFY record_no = max(record_no) OVER (PARTITION BY id)
