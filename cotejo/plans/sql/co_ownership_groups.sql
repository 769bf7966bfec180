WITH RECURSIVE assets AS @owned_assets, links AS (
    SELECT a.id_persona AS one, b.id_persona AS other FROM assets a JOIN assets b USING (parcel)
    UNION
    SELECT a.id_persona, b.id_persona FROM assets a JOIN assets b USING (plate, owned_from)
), reach(id_persona, reached) AS (
    SELECT * FROM links
    UNION
    SELECT id_persona, other FROM reach JOIN links ON one = reached
)
SELECT group_id, count(DISTINCT id_persona) AS n_people, count(DISTINCT plate) AS n_plates,
       count(DISTINCT parcel) AS n_parcels
FROM (SELECT id_persona, min(reached) AS group_id FROM reach GROUP BY id_persona) owners
JOIN assets USING (id_persona)
GROUP BY group_id
HAVING n_people > 1
