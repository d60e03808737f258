-- Supplier search for the alias 'All Machining': one row per firm and claimed child term.
WITH children AS (
    SELECT DISTINCT unnest(COALESCE(expands_to, [name])) AS child
    FROM cap_terms WHERE name = 'All Machining'
)
SELECT DISTINCT f.id, f.legal_name, t.name AS matched_term, f.confidence_score
FROM firms f
JOIN firm_caps c ON c.company_id = f.id AND c.deleted_at IS NULL
JOIN cap_terms t ON t.pos = c.capability_id
JOIN children ch ON ch.child = t.name
WHERE f.country = 'MY' AND f.deleted_at IS NULL
  AND EXISTS (SELECT 1 FROM firm_certs z WHERE z.company_id = f.id AND z.deleted_at IS NULL
              AND z.cert_type = 'ISO_9001' AND (z.expiry_date IS NULL OR z.expiry_date > DATE '2024-01-31'))
