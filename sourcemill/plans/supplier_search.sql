-- Live MY firms claiming the term at vocabulary position 1, with a current ISO_9001 certificate.
SELECT f.id, f.legal_name, f.confidence_score
FROM firms f
JOIN firm_caps c ON c.company_id = f.id AND c.deleted_at IS NULL
JOIN cap_terms t ON t.pos = c.capability_id AND t.name = (SELECT name FROM cap_terms WHERE pos = 1)
JOIN firm_certs z ON z.company_id = f.id AND z.deleted_at IS NULL
     AND z.cert_type = 'ISO_9001' AND (z.expiry_date IS NULL OR z.expiry_date > DATE '2024-01-31')
WHERE f.country = 'MY' AND f.deleted_at IS NULL
ORDER BY f.confidence_score DESC NULLS FIRST
