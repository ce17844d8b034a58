WITH counted AS (
    SELECT table_name, column_name, value, is_number, count(*) AS n FROM {{raw_cells}} GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    count(value) AS distinct_values, coalesce(sum(n) FILTER (is_number), 0)::BIGINT AS numeric_rows,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM (SELECT 'raw_' || lower(table_type) AS table_name, column_name FROM {{standard_columns}})
LEFT JOIN counted USING (table_name, column_name)
GROUP BY 1, 2
