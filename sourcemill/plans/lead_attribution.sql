-- Leads per firm, origin and the text of the search behind them.
WITH s AS (SELECT DISTINCT id, query_text FROM search_log)
SELECT l.company_id, l.origin, s.query_text, CAST(count(*) AS BIGINT) AS n
FROM leads l LEFT JOIN s ON s.id = l.search_id
GROUP BY ALL
