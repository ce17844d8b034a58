WITH earlier AS (
    WITH release_files AS (
        SELECT * FROM release_files WHERE epoch(landed_at) < epoch(TIMESTAMP '2026-01-01')
    )
    SELECT * FROM {{line_fates}} WHERE fate = 'loaded'
), later AS (
    SELECT * FROM {{line_fates}} WHERE fate = 'loaded'
), paired AS (
    SELECT table_type, earlier.line_id IS NOT NULL AS was, later.line_id IS NOT NULL AS remains,
        earlier.cell AS old_cell, later.cell AS new_cell
    FROM earlier FULL JOIN later USING (table_type, key)
), compared AS (
    SELECT *, len([n FOR n IN names IF old_cell[n] IS DISTINCT FROM new_cell[n]]) > 0 AS differs
    FROM (SELECT table_type, list(column_name) AS names FROM {{standard_columns}} GROUP BY 1)
    LEFT JOIN paired USING (table_type)
)
SELECT 'raw_' || lower(table_type) AS table_name, count(*) FILTER (NOT was) AS inserted,
    count(*) FILTER (was AND remains AND differs) AS updated,
    count(*) FILTER (NOT remains) AS deleted,
    count(*) FILTER (was AND remains AND NOT differs) AS unchanged,
    count(*) FILTER (remains) AS rows_after
FROM compared GROUP BY 1
