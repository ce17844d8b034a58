WITH points AS (
    SELECT report_id, epoch(crash_at)::BIGINT AS t, longitude AS x, latitude AS y
    FROM {{timed_crashes}} WHERE x BETWEEN 1 AND 1e8 AND y BETWEEN 1 AND 1e8
)
SELECT b.report_id, first(a.report_id ORDER BY b.t - a.t, a.report_id) AS primary_report_id,
    min(b.t - a.t) AS gap_seconds, count(DISTINCT a.report_id) AS earlier_reports
FROM points AS b JOIN points AS a ON a.t < b.t AND a.t >= b.t - 3600
WHERE a.report_id <> b.report_id AND sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 500
GROUP BY 1
