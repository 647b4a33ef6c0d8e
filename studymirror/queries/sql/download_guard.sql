-- Each download against the latest earlier one with exactly one stamp.
WITH stamped AS (
    SELECT *, study_record ->> '$.derivedSection.miscInfoModule.versionHolder' AS stamp
    FROM snapshot_history
),
downloads AS (
    SELECT download_date, count(DISTINCT nct_id) AS studies, list(DISTINCT nct_id) AS ids,
        count(DISTINCT stamp) AS distinct_versions, min(stamp) AS version_holder
    FROM stamped GROUP BY download_date
)
SELECT own.download_date, own.studies, own.distinct_versions, own.version_holder,
    baseline.studies - list_count(list_intersect(own.ids, baseline.ids)) AS lost,
    CASE
        WHEN own.distinct_versions = 0 THEN 'no_stamp'
        WHEN own.distinct_versions > 1 THEN 'mixed_stamps'
        WHEN own.version_holder < baseline.version_holder THEN 'stale'
        WHEN lost * 10 > baseline.studies THEN 'shrunk'
        ELSE 'ok'
    END AS verdict
FROM downloads AS own
ASOF LEFT JOIN (FROM downloads WHERE distinct_versions = 1) AS baseline
    ON own.download_date > baseline.download_date
