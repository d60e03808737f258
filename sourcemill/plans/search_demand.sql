-- Distinct buyers per quarter, buyer country and query text as stored.
SELECT CAST(date_trunc('quarter', s.created_at) AS DATE) AS quarter, b.country, s.query_text,
       CAST(count(DISTINCT s.user_id) AS BIGINT) AS n_buyers
FROM search_log s
LEFT JOIN buyer_profiles b ON b.user_id = s.user_id
WHERE s.user_id IS NOT NULL AND s.query_text IS NOT NULL
GROUP BY ALL
