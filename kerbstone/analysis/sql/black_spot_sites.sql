WITH yearly AS (
    SELECT unique_loc, crash_year, count(DISTINCT report_id) AS n FROM {{stg_crash}}
    WHERE csef_severity IN ('2: MI', '3: SI', '4: Fatal') GROUP BY ALL
), spans AS (
    SELECT this.*, sum(span.n)::BIGINT AS in_span
    FROM yearly AS this
    JOIN yearly AS span ON span.unique_loc = this.unique_loc
        AND span.crash_year BETWEEN this.crash_year::BIGINT - 4 AND this.crash_year
    GROUP BY ALL
)
SELECT unique_loc, max(in_span) AS peak_crashes,
    first(crash_year ORDER BY in_span DESC, crash_year DESC) AS peak_end_year,
    sum(n)::BIGINT AS injury_crashes, max(crash_year) AS last_year
FROM spans GROUP BY 1 HAVING peak_crashes >= 3
