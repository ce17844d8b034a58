SELECT table_type, file_path, string_agg(year, ',' ORDER BY year) AS years,
    if(count(*) = 1, min(year)::VARCHAR, min(year) || '–' || max(year)) AS span,
    row_number() OVER (PARTITION BY table_type ORDER BY min(year))::INTEGER AS file_rank
FROM {{year_owner}} GROUP BY 1, 2
