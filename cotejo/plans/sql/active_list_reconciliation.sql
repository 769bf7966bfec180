WITH roster AS (
    SELECT cuit, count(*) AS forms, count(DISTINCT id_persona) AS people FROM b00 GROUP BY cuit
), active AS (
    SELECT cuit, count(*) AS entries FROM cuits GROUP BY cuit
)
SELECT cuit, coalesce(forms, 0) AS n_roster, coalesce(entries, 0) AS n_list,
       coalesce(people, 0) AS n_people,
       CASE WHEN entries IS NULL THEN 'roster_only' WHEN forms IS NULL THEN 'list_only'
            ELSE 'both' END AS status,
       n_roster * n_list > 1 AS inflates
FROM roster FULL JOIN active USING (cuit)
WHERE cuit IS NOT NULL
