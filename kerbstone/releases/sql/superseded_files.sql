WITH displacers AS (
    SELECT loser.file_path, list_sort(list(DISTINCT owner.file_path)) AS owners
    FROM {{year_rivals}} AS loser JOIN {{year_owner}} AS owner USING (table_type, year)
    GROUP BY 1
)
SELECT file_path, table_type, coalesce(array_to_string(owners, ','), '') AS superseded_by,
    count(line_id) AS unread_lines
FROM {{release_catalog}}
LEFT JOIN displacers USING (file_path)
LEFT JOIN release_lines USING (file_path)
WHERE status = 'superseded'
GROUP BY ALL
