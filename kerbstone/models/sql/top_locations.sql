SELECT * FROM {{mart_high_risk_locations}}
ORDER BY total_crashes DESC, suburb, lga_name, postcode NULLS LAST
LIMIT 20
