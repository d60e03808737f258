-- Leads per firm strictly after the start of the as-of month; zero for firms without any.
SELECT f.id AS company_id, CAST(count(l.id) AS BIGINT) AS n
FROM firms f
LEFT JOIN leads l ON l.company_id = f.id AND l.created_at > TIMESTAMP '2024-01-01 00:00:00'
GROUP BY f.id
