-- Run cost from tokens and per-million prices; unknown model or tokens give NULL and 'pricing_unknown'.
WITH prices(model, pin, pout) AS (
    VALUES ('model_a', 0.15, 0.60), ('model_b', 0.03, 0.15), ('model_c', 0.80, 3.20)
),
c AS (
    SELECT r.id, r.gate_result_note,
           CAST((CAST(r.input_tokens AS DECIMAL(20,0)) * CAST(p.pin AS DECIMAL(10,4))
                 + CAST(r.output_tokens AS DECIMAL(20,0)) * CAST(p.pout AS DECIMAL(10,4))) / 1000000 AS DECIMAL(12,8)) AS cost_usd
    FROM model_runs r LEFT JOIN prices p ON p.model = r.model
)
SELECT id, cost_usd, CASE WHEN cost_usd IS NULL THEN 'pricing_unknown' ELSE gate_result_note END AS gate_result_note
FROM c
