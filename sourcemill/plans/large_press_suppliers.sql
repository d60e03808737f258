-- Live firms with at least one live claim whose press tonnage (a JSON whole number,
-- capacity or maximum) is 800 or more: the largest tonnage and the number of such claims.
WITH claims AS (
    SELECT company_id,
           CASE WHEN json_type(parameters, '$.press_capacity_tonnes') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(parameters, '$.press_capacity_tonnes') AS INTEGER) END AS cap,
           CASE WHEN json_type(parameters, '$.press_tonnage_max') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(parameters, '$.press_tonnage_max') AS INTEGER) END AS tmax
    FROM firm_caps
    WHERE deleted_at IS NULL AND parameters IS NOT NULL AND json_valid(parameters)
),
big AS (
    SELECT company_id, max(greatest(cap, tmax)) AS max_tonnes, count(*) AS n_claims
    FROM claims
    WHERE greatest(cap, tmax) >= 800
    GROUP BY company_id
)
SELECT f.id, f.legal_name, f.country, CAST(b.max_tonnes AS INTEGER) AS max_tonnes, CAST(b.n_claims AS BIGINT) AS n_claims
FROM firms f JOIN big b ON b.company_id = f.id
WHERE f.deleted_at IS NULL
