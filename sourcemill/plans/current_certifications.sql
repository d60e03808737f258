-- Live certificates with no expiry or one after the as-of date.
SELECT id, company_id, cert_type, expiry_date
FROM firm_certs
WHERE deleted_at IS NULL AND (expiry_date IS NULL OR expiry_date > DATE '2024-01-31')
