SELECT (SELECT max(crash_year) FROM {{stg_crash}} WHERE report_id = occupant.report_id) AS crash_year,
    count(*) AS total_casualties,
    count(*) FILTER (lower(trim(seat_belt, ' ')) IN ('not worn', 'unknown')) AS no_seatbelt_count,
    round(1e4 * no_seatbelt_count / count(*)) / 100 AS no_seatbelt_rate_pct
FROM {{stg_casualty}} AS occupant
WHERE casualty_type IN ('Driver', 'Passenger')
GROUP BY 1
