-- Every stored row with the hash of its text.
WITH stored_rows(component, nct_id, payload) AS (
    SELECT 'core', * FROM studies_core UNION ALL SELECT 'derived', * FROM studies_derived
)
SELECT *, md5(payload) AS payload_hash FROM stored_rows
