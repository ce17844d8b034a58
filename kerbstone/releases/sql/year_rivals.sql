SELECT table_type, year::INTEGER AS year, file_path,
    row_number() OVER (
        PARTITION BY table_type, year ORDER BY end_year DESC, end_year - start_year DESC, file_path
    ) AS place,
    count(*) OVER (PARTITION BY table_type, year) AS covering_files
FROM {{release_ranges}}
JOIN range(2000, 2100) AS century(year) ON year BETWEEN start_year AND end_year
