-- The components present after the last change stamped 2025-06-30 or earlier.
WITH components(component, text_column) AS (
    VALUES ('core', 'core_study_record'), ('derived', 'derived_section_norm_json')
),
changes AS (SELECT DISTINCT * FROM change_log WHERE nct_id IS NOT NULL),
events AS (
    SELECT *, operation_type = 'DELETE' AS deletes,
        if(component = 'core', core_study_record, derived_section_norm_json) AS payload
    FROM changes JOIN components
        ON operation_type = 'DELETE' OR list_contains(columns_to_update, text_column)
),
cutoff AS (SELECT max(changed_at) FROM changes WHERE version_holder <= '2025-06-30'),
present AS (
    FROM events WHERE changed_at <= (FROM cutoff)
    QUALIFY NOT deletes AND 1 = row_number()
        OVER (PARTITION BY component, nct_id ORDER BY changed_at DESC, change_id DESC)
)
SELECT component, nct_id, payload, version_holder FROM present
