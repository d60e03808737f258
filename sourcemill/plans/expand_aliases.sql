-- Logged queries matched to vocabulary names (lower-cased, trimmed); aliases fan out to children.
WITH q AS (SELECT DISTINCT query_text AS query FROM search_log WHERE query_text IS NOT NULL),
v AS (
    SELECT lower(trim(name)) AS k, unnest(COALESCE(expands_to, [name])) AS term,
           generate_subscripts(COALESCE(expands_to, [name]), 1) AS pos
    FROM cap_terms
)
SELECT q.query, CAST(v.pos AS INTEGER) AS pos, v.term
FROM q JOIN v ON lower(trim(q.query)) = v.k
