-- The upserts that name each table's column.
WITH components(component, text_column) AS (
    VALUES ('core', 'core_study_record'), ('derived', 'derived_section_norm_json')
),
routed AS (
    SELECT *, if(component = 'core', core_study_record, derived_section_norm_json) AS payload
    FROM pending_upserts JOIN components ON list_contains(columns_to_update, text_column)
)
SELECT component, nct_id, payload, operation_type,
    array_to_string(columns_to_update, ',') AS columns_to_update
FROM routed
