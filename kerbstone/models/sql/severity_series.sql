UNPIVOT (
    SELECT crash_year, coalesce(sum(total_fatalities), 0)::BIGINT AS total_fatalities,
        coalesce(sum(total_serious_injuries), 0)::BIGINT AS total_serious_injuries,
        coalesce(sum(total_minor_injuries), 0)::BIGINT AS total_minor_injuries
    FROM {{mart_crash_severity_trends}} GROUP BY 1
) ON COLUMNS(* EXCLUDE (crash_year)) INTO NAME severity_type VALUE count
