-- Brute force: trigram Jaccard of every queued name against every live firm's normalised name.
WITH names AS (SELECT DISTINCT company_name AS name FROM enrich_batch WHERE company_name IS NOT NULL),
firm AS (SELECT id, legal_name, name_normalized FROM firms WHERE deleted_at IS NULL AND name_normalized IS NOT NULL),
ngrams AS (
    SELECT s, list_distinct(flatten(list_transform(
               regexp_extract_all(lower(s), '[\pL\pN]+'),
               lambda w: list_transform(range(1, length('  ' || w || ' ') - 1),
                                   lambda i: substr('  ' || w || ' ', i, 3))))) AS g
    FROM (SELECT name AS s FROM names UNION SELECT name_normalized FROM firm)
),
pairs AS (
    SELECT n.name, f.id, f.legal_name,
           CAST(length(list_intersect(a.g, b.g)) AS DOUBLE)
             / length(list_distinct(list_concat(a.g, b.g))) AS sim
    FROM names n JOIN ngrams a ON a.s = n.name
    CROSS JOIN firm f JOIN ngrams b ON b.s = f.name_normalized
    WHERE length(a.g) > 0 AND length(b.g) > 0
)
SELECT name, id, legal_name, sim FROM pairs
WHERE sim >= 0.3
QUALIFY row_number() OVER (PARTITION BY name ORDER BY sim DESC, id) <= 5
