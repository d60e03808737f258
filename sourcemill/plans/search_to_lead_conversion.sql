-- Per normalised query: searches, zero-result searches, distinct buyers and leads produced.
WITH s AS (
    SELECT DISTINCT id, user_id, query_text, results_count FROM search_log WHERE query_text IS NOT NULL
),
q AS (
    SELECT *, lower(trim(regexp_replace(query_text, '\s+', ' ', 'g'))) AS query FROM s
),
l AS (SELECT search_id, count(*) AS k FROM leads WHERE search_id IS NOT NULL GROUP BY search_id)
SELECT query,
       CAST(count(*) AS BIGINT) AS n_searches,
       CAST(count(*) FILTER (WHERE results_count = 0) AS BIGINT) AS n_zero,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_buyers,
       CAST(COALESCE(sum(l.k), 0) AS BIGINT) AS n_leads
FROM q LEFT JOIN l ON l.search_id = q.id
GROUP BY query
