-- Each table's own upserts, and every deletion for both.
WITH components(component, text_column) AS (
    VALUES ('core', 'core_study_record'), ('derived', 'derived_section_norm_json')
),
routed AS (
    SELECT *, if(component = 'core', core_study_record, derived_section_norm_json) AS payload
    FROM pending_upserts JOIN components ON list_contains(columns_to_update, text_column)
)
SELECT component, nct_id, 'UPSERT' AS operation, operation_type, payload FROM routed
UNION ALL
SELECT unnest(['core', 'derived']), nct_id, 'DELETE', operation_type, NULL FROM pending_deletions
