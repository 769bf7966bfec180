WITH titles AS (
    SELECT id_persona, plate, owned_from, max(owned_from) OVER (PARTITION BY plate) AS newest
    FROM @owned_assets WHERE plate IS NOT NULL
), counts AS (
    SELECT id_persona, count(DISTINCT plate) AS n_plates,
           count(DISTINCT plate) FILTER (owned_from IS NULL OR owned_from = newest) AS n_still_held
    FROM (SELECT DISTINCT id_persona FROM @multi_vehicle_owners) flagged
    LEFT JOIN titles USING (id_persona)
    GROUP BY id_persona
)
SELECT *, if(n_plates > 2, 'sold_on', 'repeated_records') AS reason
FROM counts
WHERE n_still_held <= 2
