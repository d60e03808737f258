-- Rows removed or cleared when soft-deleted firms are hard-deleted.
WITH gone AS (SELECT id FROM firms WHERE deleted_at IS NOT NULL),
gone_sites AS (SELECT id FROM firm_sites WHERE company_id IN (SELECT id FROM gone))
SELECT 'firms' AS table_name, id AS row_id, 'deleted' AS action FROM gone
UNION ALL SELECT 'firm_sites', id, 'deleted' FROM gone_sites
UNION ALL SELECT 'firm_caps', id, 'deleted' FROM firm_caps WHERE company_id IN (SELECT id FROM gone)
UNION ALL SELECT 'firm_certs', id, 'deleted' FROM firm_certs WHERE company_id IN (SELECT id FROM gone)
UNION ALL SELECT 'leads', id, 'deleted' FROM leads WHERE company_id IN (SELECT id FROM gone)
UNION ALL SELECT 'firm_caps', id, 'facility_cleared' FROM firm_caps
    WHERE company_id NOT IN (SELECT id FROM gone) AND facility_id IN (SELECT id FROM gone_sites)
UNION ALL SELECT 'firm_certs', id, 'facility_cleared' FROM firm_certs
    WHERE company_id NOT IN (SELECT id FROM gone) AND facility_id IN (SELECT id FROM gone_sites)
