WITH named AS (
    SELECT id_persona, fnac, @fold(deno) AS name FROM datos WHERE fnac <> DATE '1900-01-01'
), sets AS (
    SELECT *, list_distinct([substr(name, i, 3) FOR i IN range(1, length(name) - 1)]) AS grams
    FROM named WHERE length(name) >= 3
)
SELECT a.id_persona AS id_a, b.id_persona AS id_b,
       max(len(list_intersect(a.grams, b.grams)) / list_unique(a.grams || b.grams)) AS similarity
FROM sets a JOIN sets b ON a.fnac = b.fnac AND a.id_persona < b.id_persona
GROUP BY 1, 2
HAVING similarity >= 0.6
