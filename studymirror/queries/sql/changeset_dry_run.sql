-- The real effect of the requests for each stored row.
WITH components(component, text_column) AS (
    VALUES ('core', 'core_study_record'), ('derived', 'derived_section_norm_json')
),
routed AS (
    SELECT *, if(component = 'core', core_study_record, derived_section_norm_json) AS payload
    FROM pending_upserts JOIN components ON list_contains(columns_to_update, text_column)
),
stored_rows(component, nct_id, payload) AS (
    SELECT 'core', * FROM studies_core UNION ALL SELECT 'derived', * FROM studies_derived
),
stored AS (
    SELECT component, nct_id, max(payload) AS payload
    FROM stored_rows WHERE nct_id IS NOT NULL GROUP BY ALL
),
asked AS (
    SELECT component, nct_id, payload, false AS deletes,
        operation_type = if(nct_id IN (SELECT nct_id FROM stored), 'INSERT', 'UPDATE') AS stale
    FROM routed
    UNION ALL
    SELECT unnest(['core', 'derived']), nct_id, NULL, true, false FROM pending_deletions
)
SELECT component, nct_id, count(*) AS requests,
    CASE
        WHEN bool_or(deletes) THEN if(count(stored.nct_id) > 0, 'deleted', 'absent')
        WHEN count(stored.nct_id) = 0 THEN 'inserted'
        WHEN max(asked.payload) = max(stored.payload) THEN 'unchanged'
        ELSE 'replaced'
    END AS effect,
    bool_or(stale) AS stale
FROM asked LEFT JOIN stored USING (component, nct_id)
WHERE nct_id IS NOT NULL
GROUP BY component, nct_id
