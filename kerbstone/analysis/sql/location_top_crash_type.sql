WITH counted AS (
    SELECT suburb, lga_name, postcode, crash_type, count(*) AS n, count(crash_type) AS typed
    FROM {{stg_crash}} WHERE suburb IS NOT NULL AND lga_name IS NOT NULL GROUP BY ALL
)
SELECT suburb, lga_name, postcode, sum(n)::BIGINT AS total_crashes,
    first(crash_type ORDER BY typed DESC, crash_type) AS top_crash_type,
    max(typed) AS top_type_crashes,
    rank() OVER (PARTITION BY lga_name ORDER BY sum(n) DESC)::INTEGER AS rank_in_lga
FROM counted GROUP BY 1, 2, 3
