WITH counted AS (
    SELECT report_id, unit_type, count(*) AS n FROM raw_units GROUP BY ALL
), met AS (
    SELECT a.report_id, a.unit_type AS type_a, b.unit_type AS type_b,
        if(type_a = type_b, a.n * (a.n - 1) // 2, a.n * b.n) AS pairs,
        a.report_id IN (SELECT report_id FROM raw_crash WHERE csef_severity = '4: Fatal') AS fatal
    FROM counted AS a JOIN counted AS b ON a.report_id = b.report_id AND a.unit_type <= b.unit_type
)
SELECT type_a, type_b, sum(pairs)::BIGINT AS unit_pairs, count(*) AS crashes,
    count(*) FILTER (fatal) AS fatal_crashes
FROM met WHERE pairs > 0 GROUP BY 1, 2
