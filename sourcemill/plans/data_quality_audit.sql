-- Every constraint violation across the supplier tables, as (table_name, row_id, rule).
WITH lf AS (SELECT * FROM firms WHERE deleted_at IS NULL),
v AS (
    SELECT 'firms' AS table_name, id AS row_id, 'uq_registration' AS rule FROM lf
    WHERE registration_number IS NOT NULL AND (country, registration_number) IN (
        SELECT (country, registration_number) FROM lf WHERE registration_number IS NOT NULL
        GROUP BY country, registration_number HAVING count(*) > 1)
    UNION ALL
    SELECT 'firms', id, 'uq_domain' FROM lf
    WHERE domain IN (SELECT domain FROM lf WHERE domain IS NOT NULL GROUP BY domain HAVING count(*) > 1)
    UNION ALL
    SELECT 'firm_sites', id, 'uq_primary_site' FROM firm_sites
    WHERE deleted_at IS NULL AND is_primary AND company_id IN (
        SELECT company_id FROM firm_sites WHERE deleted_at IS NULL AND is_primary
        GROUP BY company_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'firm_caps', c.id, 'uq_capability' FROM firm_caps c
    JOIN (SELECT company_id, capability_id, COALESCE(facility_id, 0) AS f FROM firm_caps
          WHERE deleted_at IS NULL GROUP BY ALL HAVING count(*) > 1) d
      ON d.company_id = c.company_id AND d.capability_id = c.capability_id AND d.f = COALESCE(c.facility_id, 0)
    WHERE c.deleted_at IS NULL
    UNION ALL
    SELECT 'firms', id, 'enum_primary_output' FROM firms WHERE primary_output NOT IN
        ('machined_parts','molded_parts','stamped_parts','cast_parts','forged_parts','tooling','assemblies','machines_equipment','complete_products')
    UNION ALL
    SELECT 'firms', id, 'enum_claim_status' FROM firms WHERE claim_status NOT IN ('unclaimed','claimed','verified')
    UNION ALL
    SELECT 'firm_caps', id, 'enum_evidence_type' FROM firm_caps WHERE evidence_type NOT IN
        ('equipment_list','website_claim','customer_reference','cert_required','scraped_inference','vendor_claimed')
    UNION ALL
    SELECT 'leads', id, 'enum_origin' FROM leads WHERE origin NOT IN ('listing_page','search_results','direct_link','outbound')
    UNION ALL
    SELECT 'leads', id, 'enum_status' FROM leads WHERE status NOT IN ('new','viewed','responded','closed','spam')
    UNION ALL
    SELECT 'cap_terms', pos, 'enum_category' FROM cap_terms WHERE category NOT IN
        ('process','capability_attribute','material','certification','specialization','equipment','integration_scope')
    UNION ALL
    SELECT 'firms', id, 'range_confidence' FROM firms WHERE confidence_score < 0 OR confidence_score > 1
    UNION ALL
    SELECT 'firm_caps', id, 'range_confidence' FROM firm_caps WHERE source_confidence < 0 OR source_confidence > 1
    UNION ALL
    SELECT 'firms', id, 'len_legal_name' FROM firms WHERE length(legal_name) > 500
    UNION ALL
    SELECT 'firms', id, 'len_domain' FROM firms WHERE length(domain) > 255
    UNION ALL
    SELECT 'firms', id, 'len_country' FROM firms WHERE length(country) > 2
    UNION ALL
    SELECT 'firms', id, 'len_registration_number' FROM firms WHERE length(registration_number) > 100
    UNION ALL
    SELECT 'firm_sites', id, 'fk_company_id' FROM firm_sites WHERE company_id NOT IN (SELECT id FROM firms)
    UNION ALL
    SELECT 'firm_caps', id, 'fk_company_id' FROM firm_caps WHERE company_id NOT IN (SELECT id FROM firms)
    UNION ALL
    SELECT 'firm_caps', id, 'fk_facility_id' FROM firm_caps
    WHERE facility_id IS NOT NULL AND facility_id NOT IN (SELECT id FROM firm_sites)
    UNION ALL
    SELECT 'firm_caps', id, 'fk_capability_id' FROM firm_caps WHERE capability_id NOT IN (SELECT pos FROM cap_terms)
    UNION ALL
    SELECT 'firm_certs', id, 'fk_company_id' FROM firm_certs WHERE company_id NOT IN (SELECT id FROM firms)
    UNION ALL
    SELECT 'firm_certs', id, 'fk_facility_id' FROM firm_certs
    WHERE facility_id IS NOT NULL AND facility_id NOT IN (SELECT id FROM firm_sites)
    UNION ALL
    SELECT 'leads', id, 'fk_company_id' FROM leads WHERE company_id NOT IN (SELECT id FROM firms)
)
SELECT DISTINCT table_name, CAST(row_id AS BIGINT) AS row_id, rule FROM v
