SELECT crash_month_name, crash_month, count(*) AS row_count,
    (crash_month BETWEEN 1 AND 12) IS TRUE AS passed
FROM {{stg_crash}} GROUP BY 1, 2
