-- uses: judged_cells
SELECT record_no, column_name, raw_value, reason FROM judged_cells WHERE reason IS NOT NULL
