-- Pending queue rows joined to successfully fetched site text on the exact URL.
WITH ok AS (SELECT url, markdown FROM site_cache WHERE markdown IS NOT NULL AND fetch_status = 'ok')
SELECT b.id,
       CASE WHEN b.staging_text IS NULL AND ok.markdown IS NULL THEN NULL
            ELSE concat_ws(chr(10) || chr(10), b.staging_text, ok.markdown) END AS input_text,
       COALESCE(b.staging_text IS NOT NULL AND b.staging_text <> '', false) AS has_staging_text,
       ok.markdown IS NOT NULL AS has_website_crawl
FROM enrich_batch b LEFT JOIN ok ON ok.url = b.website
WHERE b.enrichment_status = 'pending'
