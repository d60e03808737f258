-- Each non-shared cluster with its own terms and every shared term.
WITH clusters AS (SELECT DISTINCT cluster FROM cap_terms WHERE cluster <> 'shared'),
rows AS (
    SELECT cluster, name AS term, false AS is_shared FROM cap_terms WHERE cluster <> 'shared'
    UNION ALL
    SELECT c.cluster, t.name, true FROM clusters c, cap_terms t WHERE t.cluster = 'shared'
)
SELECT cluster, term, bool_and(is_shared) AS is_shared FROM rows GROUP BY cluster, term
