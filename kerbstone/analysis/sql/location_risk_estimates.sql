WITH counts AS (
    SELECT suburb, lga_name, postcode, total_crashes AS n,
        fatal_crashes + serious_injury_crashes AS s, sum(s) OVER () / sum(n) OVER () AS m
    FROM {{mart_high_risk_locations}}
), spread AS (
    SELECT *, greatest(0, sum(n * (s / n - m) ** 2 - m * (1 - m)) OVER () / sum(n) OVER ()) AS v
    FROM counts
)
SELECT suburb, lga_name, postcode, n AS total_crashes, s AS severe_crashes,
    if(v = 0, 0, v / (v + m * (1 - m) / n)) AS weight,
    weight * s / n + (1 - weight) * m AS estimated_share
FROM spread
