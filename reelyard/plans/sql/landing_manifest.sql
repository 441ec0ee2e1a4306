WITH named AS (
    SELECT *, string_split(string_split(file_path, '/')[-1][2:], '.') AS parts FROM landing_files
)
SELECT file_path, CASE WHEN len(parts) > 1 THEN parts[-1] ELSE '' END AS extension,
    CASE WHEN extension IN ('zip', 'gz') THEN extension WHEN extension = 'txt' THEN 'skip' ELSE 'reject' END AS route,
    octet_length(content) AS size_bytes
FROM named
