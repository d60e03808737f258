-- Per vocabulary row: distinct live firms with a live claim of the term, and distinct
-- searches whose filters JSON lists the term's position as a number in capability_ids.
WITH suppliers AS (
    SELECT c.capability_id AS pos, count(DISTINCT c.company_id) AS n_suppliers
    FROM firm_caps c JOIN firms f ON f.id = c.company_id
    WHERE c.deleted_at IS NULL AND f.deleted_at IS NULL
    GROUP BY c.capability_id
),
searches AS (
    SELECT DISTINCT id, results_count, filters FROM search_log
    WHERE filters IS NOT NULL AND json_valid(filters)
),
listed AS (
    SELECT DISTINCT s.id, s.results_count, CAST(v AS DOUBLE) AS cap
    FROM searches s,
         unnest(CASE WHEN json_type(s.filters, '$.capability_ids') = 'ARRAY'
                     THEN json_extract(s.filters, '$.capability_ids[*]') END) AS t(v)
    WHERE json_type(v) IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
),
demand AS (
    SELECT cap, count(*) AS n_searches, count(*) FILTER (WHERE results_count = 0) AS n_zero
    FROM listed GROUP BY cap
)
SELECT t.pos, t.name,
       CAST(coalesce(s.n_suppliers, 0) AS BIGINT) AS n_suppliers,
       CAST(coalesce(d.n_searches, 0) AS BIGINT) AS n_searches,
       CAST(coalesce(d.n_zero, 0) AS BIGINT) AS n_zero
FROM cap_terms t
LEFT JOIN suppliers s ON s.pos = t.pos
LEFT JOIN demand d ON d.cap = t.pos
