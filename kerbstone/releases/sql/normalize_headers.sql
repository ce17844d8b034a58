WITH csv_texts AS (
    SELECT file_path, nullif(regexp_replace(header_line, '^\x{FEFF}', ''), '') AS text
    FROM release_files
), titles AS (
    SELECT file_path, generate_subscripts(fields, 1)::INTEGER AS pos, unnest(fields) AS title
    FROM {{csv_fields}}
), named AS (
    SELECT *, regexp_replace(replace(lower(
        regexp_replace(title, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
    ), ' ', '_'), '\W', '', 'g') AS column_name
    FROM titles
)
SELECT *, column_name <> '' AND pos = min(pos) OVER (PARTITION BY file_path, column_name) AS usable
FROM named
