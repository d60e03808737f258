-- Per-model summary of the newest v2 runs of the companies every model processed.
-- Rounding is done on scaled integers so halves go away from zero exactly.
WITH analysed AS (
    SELECT r.*, b.company_name,
           CASE WHEN json_valid(r.parsed_capabilities) THEN r.parsed_capabilities::JSON END AS pj
    FROM model_runs r
    JOIN enrich_batch b ON r.staging_row_id = b.id
),
counted AS (
    SELECT *,
           COALESCE(CASE WHEN json_type(pj, '$.capabilities_passed') = 'ARRAY'
                         THEN json_array_length(pj, '$.capabilities_passed') END, 0) AS n_passed,
           COALESCE(CASE WHEN json_type(pj, '$.capabilities_below') = 'ARRAY'
                         THEN json_array_length(pj, '$.capabilities_below') END, 0) AS n_below,
           COALESCE(CASE WHEN json_type(pj, '$.unmatched_claims') = 'ARRAY'
                         THEN json_array_length(pj, '$.unmatched_claims') END, 0) AS n_unmatched,
           CAST(cost_usd * 100000000 AS HUGEINT) AS c8
    FROM analysed
),
latest AS (
    SELECT * FROM counted
    WHERE prompt_version = 'v2'
    QUALIFY row_number() OVER (PARTITION BY company_name, model
                               ORDER BY created_at DESC NULLS FIRST, id DESC) = 1
),
cohort AS (
    SELECT company_name FROM latest GROUP BY company_name
    HAVING count(DISTINCT model) = (SELECT count(DISTINCT model) FROM latest)
),
c AS (
    SELECT * FROM latest WHERE company_name IN (SELECT company_name FROM cohort)
)
SELECT model,
       CAST(count(*) AS BIGINT) AS n_companies,
       CAST(count(*) FILTER (WHERE gate_result = 'passed') AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE gate_result = 'below_threshold') AS BIGINT) AS below_threshold,
       CAST(count(*) FILTER (WHERE gate_result = 'no_signal') AS BIGINT) AS no_signal,
       CAST(count(*) FILTER (WHERE gate_result = 'parse_failed') AS BIGINT) AS parse_failed,
       CAST(count(*) FILTER (WHERE gate_result = 'api_error') AS BIGINT) AS api_error,
       CAST(count(gate_result_note) AS BIGINT) AS rows_with_note,
       CAST(CAST((2 * sum(n_passed) * 100 + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS avg_passed,
       CAST(CAST((2 * sum(n_below) * 100 + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS avg_below,
       CAST(CAST((2 * sum(n_unmatched) * 100 + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS avg_unmatched,
       CAST((2 * sum(input_tokens) + count(input_tokens)) // NULLIF(2 * count(input_tokens), 0) AS BIGINT) AS avg_input_tokens,
       CAST((2 * sum(output_tokens) + count(output_tokens)) // NULLIF(2 * count(output_tokens), 0) AS BIGINT) AS avg_output_tokens,
       CAST((2 * sum(reasoning_tokens) + count(reasoning_tokens)) // NULLIF(2 * count(reasoning_tokens), 0) AS BIGINT) AS avg_reasoning_tokens,
       CAST(CAST((2 * sum(c8) + count(c8)) // NULLIF(2 * count(c8), 0) AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(20,8)) AS avg_cost_usd,
       CAST(CAST((sum(c8) + 50) // 100 AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) AS total_cost_usd,
       CAST(CAST((2 * sum(c8) * 5400 + count(c8) * 1000000) // NULLIF(2 * count(c8) * 1000000, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS projected_5400_usd,
       CAST(count(*) - count(cost_usd) AS BIGINT) AS cost_unknown_rows
FROM c
GROUP BY model
