-- The net change of the third quarter of 2025.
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
earlier AS (
    FROM events WHERE changed_at < TIMESTAMP '2025-07-01'
    QUALIFY NOT deletes AND 1 = row_number()
        OVER (PARTITION BY component, nct_id ORDER BY changed_at DESC, change_id DESC)
),
later AS (
    FROM events WHERE changed_at < TIMESTAMP '2025-10-01'
    QUALIFY NOT deletes AND 1 = row_number()
        OVER (PARTITION BY component, nct_id ORDER BY changed_at DESC, change_id DESC)
)
SELECT component, nct_id,
    CASE
        WHEN earlier.change_id IS NULL THEN 'INSERT'
        WHEN later.change_id IS NULL THEN 'DELETE'
        ELSE 'UPDATE'
    END AS operation_type,
    later.payload
FROM earlier FULL JOIN later USING (component, nct_id)
WHERE earlier.change_id IS NULL OR later.change_id IS NULL
    OR earlier.payload IS DISTINCT FROM later.payload
