WITH RECURSIVE dense AS (
    SELECT floor(longitude / 100)::BIGINT AS cell_x, floor(latitude / 100)::BIGINT AS cell_y,
        count(DISTINCT report_id) AS crashes
    FROM {{stg_crash}} WHERE longitude BETWEEN 1 AND 1e8 AND latitude BETWEEN 1 AND 1e8
    GROUP BY 1, 2
    QUALIFY crashes >= 3 AND crashes >= 2 * avg(crashes) OVER ()
), reached(cell_x, cell_y, x, y) AS (
    SELECT cell_x, cell_y, cell_x, cell_y FROM dense
    UNION
    SELECT reached.cell_x, reached.cell_y, dense.cell_x, dense.cell_y
    FROM reached
    JOIN dense ON dense.cell_x BETWEEN x - 1 AND x + 1 AND dense.cell_y BETWEEN y - 1 AND y + 1
)
SELECT own.*, min([x, y])[1] AS zone_x, min([x, y])[2] AS zone_y, count(*) AS zone_cells,
    sum(other.crashes)::BIGINT AS zone_crashes
FROM dense AS own
JOIN reached USING (cell_x, cell_y)
JOIN dense AS other ON other.cell_x = x AND other.cell_y = y
GROUP BY ALL
