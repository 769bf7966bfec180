WITH listed AS (
    SELECT DISTINCT substr(name, 4) AS registry, person
    FROM (UNPIVOT @roster_listings ON COLUMNS('^in_') INTO NAME name VALUE person)
), registries AS (
    SELECT unnest(['pnc', 'jub_pen', 'empleo_dep', 'asig_fam', 'fallecidos', 'juridicas', 'rubps'])
        AS name
), pairs AS (
    SELECT a.name AS registry_a, b.name AS registry_b,
           (SELECT count(*) FROM listed WHERE registry = a.name) AS n_a,
           (SELECT count(*) FROM listed WHERE registry = b.name) AS n_b,
           (SELECT count(DISTINCT person) FROM listed WHERE registry IN (a.name, b.name)) AS either
    FROM registries a JOIN registries b ON a.name < b.name
)
SELECT * EXCLUDE (either), n_a + n_b - either AS n_both, n_both / nullif(either, 0) AS jaccard
FROM pairs
