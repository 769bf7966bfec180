WITH titles AS (
    SELECT DISTINCT plate, id_persona, owned_from FROM @owned_assets
    WHERE plate IS NOT NULL AND owned_from IS NOT NULL
)
SELECT *,
       (SELECT min(o.owned_from) FROM titles o
        WHERE o.plate = t.plate AND o.owned_from > t.owned_from) AS owned_until,
       (SELECT count(*) FROM titles o
        WHERE o.plate = t.plate AND o.owned_from = t.owned_from) AS n_owners
FROM titles t
