WITH mart AS {{mart_crash_severity_trends}}
SELECT this.crash_year, this.csef_severity, this.total_crashes,
    max(span.total_crashes) FILTER (span.crash_year = this.crash_year::BIGINT - 1)
        AS previous_crashes,
    1e2 * (this.total_crashes - previous_crashes) / previous_crashes AS change_pct,
    count(*)::INTEGER AS rolling_years, avg(span.total_crashes) AS rolling_avg_crashes,
    coalesce(sum(span.total_fatalities), 0)::BIGINT AS rolling_fatalities
FROM mart AS this
JOIN mart AS span ON span.csef_severity = this.csef_severity
    AND span.crash_year BETWEEN this.crash_year::BIGINT - 2 AND this.crash_year
GROUP BY 1, 2, 3
