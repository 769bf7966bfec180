SELECT 'eligibility_screen' AS report, count(*) AS n_rows, count(DISTINCT id_persona) AS n_people
FROM @eligibility_screen
UNION ALL
SELECT 'multi_vehicle_owners', count(*), count(DISTINCT id_persona) FROM @multi_vehicle_owners
UNION ALL
SELECT 'multi_property_owners', count(*), count(DISTINCT id_persona) FROM @multi_property_owners
UNION ALL
SELECT 'coverage_by_area', count(*), (sum(efectores) // 2)::BIGINT FROM @coverage_by_area
UNION ALL
SELECT 'active_coverage', count(*), (sum(efectores) // 2)::BIGINT FROM @active_coverage
