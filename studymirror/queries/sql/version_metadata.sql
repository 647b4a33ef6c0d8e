-- The snapshot's envelopes and the number of documents with each.
SELECT printf(
        '{"derivedSection":{"miscInfoModule":{"versionHolder":%s}}}',
        coalesce(stamp::VARCHAR, 'null')
    ) AS version_holder_json,
    stamp ->> '$' AS version_holder,
    count(*) AS documents
FROM (
    SELECT study_record -> '$.derivedSection.miscInfoModule.versionHolder' AS stamp
    FROM study_snapshot
)
GROUP BY ALL
