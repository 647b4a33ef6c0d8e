-- Both stored tables after the pending change set.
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
wanted AS (
    SELECT component, nct_id, max(payload) AS payload
    FROM routed WHERE nct_id IS NOT NULL GROUP BY ALL
),
applied AS (
    SELECT component, nct_id, coalesce(wanted.payload, stored.payload) AS payload
    FROM stored FULL JOIN wanted USING (component, nct_id)
    ANTI JOIN pending_deletions USING (nct_id)
)
FROM applied
