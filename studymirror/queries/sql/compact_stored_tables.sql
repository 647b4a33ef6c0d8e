-- The place of each stored row in order of id and text.
WITH stored_rows(component, nct_id, payload) AS (
    SELECT 'core', * FROM studies_core UNION ALL SELECT 'derived', * FROM studies_derived
)
SELECT component,
    row_number() OVER (PARTITION BY component ORDER BY nct_id NULLS LAST, payload NULLS LAST)
        AS position,
    nct_id, md5(payload) AS payload_hash
FROM stored_rows
