WITH kinds AS (
    SELECT tipo_ef, count(DISTINCT id_persona) AS efectores,
           count(DISTINCT COLUMNS('^in_(.*)')) AS '\1'
    FROM @roster_listings
    GROUP BY tipo_ef
)
SELECT * FROM kinds
UNION ALL
SELECT 'TOTAL', coalesce(sum(COLUMNS(* EXCLUDE (tipo_ef))), 0)::BIGINT FROM kinds
