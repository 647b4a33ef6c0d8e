-- The stamps that occur in the snapshot.
SELECT study_record ->> '$.derivedSection.miscInfoModule.versionHolder' AS version_holder
FROM study_snapshot
EXCEPT SELECT NULL
