-- Per session: searches, distinct query texts, first and last time, whether a lead followed.
WITH s AS (
    SELECT DISTINCT id, session_id, query_text, created_at FROM search_log WHERE session_id IS NOT NULL
)
SELECT session_id,
       CAST(count(*) AS BIGINT) AS n_searches,
       CAST(count(DISTINCT query_text) AS BIGINT) AS n_queries,
       min(created_at) AS first_at,
       max(created_at) AS last_at,
       bool_or(id IN (SELECT search_id FROM leads WHERE search_id IS NOT NULL)) AS has_lead
FROM s
GROUP BY session_id
