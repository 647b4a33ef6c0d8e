"""Test loading archives, directory trees, JSON Lines and CSV. The corrupt inputs are synthetic."""

import csv
import io
import random
import zipfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from studymirror.errors import MalformedInputError, MissingInputError
from studymirror.plans import load
from studymirror.sources import archives, json_files
from studymirror.sources.csv_files import csv_to_parquet, read_csv_text
from studymirror.sources.folders import list_files, read_files
from studymirror.sources.json_files import read_json_lines
from studymirror.sources.snapshots import read_snapshot
from studymirror.sources.versioned import VersionedFolder
from studymirror.sources.zip_directory import open_member, read_central_directory
from tests.brute_force import basics as b
from tests.brute_force.documents import parse_file_layout, iter_json_records
from tests.support.inputs import read_ids_by_file, write_files, write_zip
from tests.support.registry import make_study_json
from tests.support.tables import assert_same_rows

ONE = make_study_json("NCT00010001")
TWO = make_study_json("NCT00020002")


@pytest.fixture
def snapshots(spark, tmp_path):
    return VersionedFolder(spark, tmp_path / "snapshots")


def read_built_snapshot(snapshots):
    return read_snapshot(snapshots).select("bucket", "nct_id", "study_record")


def test_build_filters_members_and_buckets_by_file_name(snapshots, tmp_path):
    members = {
        "studies/": "",
        "studies/NCT00010001.json": f"\n {ONE}\r\n",
        "studies/NCT0009_other.json": TWO,
        "studies/NCT00030000.json": f"{ONE}\r\n\r\n{{}}\n",
        "studies/NCT00040000.json": " \n",
        "NCT00050000.json": "not read",
        "studies/held/NCT00060000.json": "not read",
        "studies/nct00070000.json": "not read",
        "studies/NCT00080000.JSON": "not read",
    }
    write_zip(tmp_path / "in" / "a.zip", members)
    folder = write_zip(
        tmp_path / "in" / "_b", {"again/NCT00010001.json": ONE}, zipfile.ZIP_STORED
    )

    for _ in range(2):
        load.build_snapshot(folder, snapshots)
    assert_same_rows(
        read_built_snapshot(snapshots),
        [
            *[("NCT0001", "NCT00010001", ONE)] * 2,
            ("NCT0009", "NCT00020002", TWO),
            ("NCT0003", "NCT00010001", ONE),
            ("NCT0003", None, "{}"),
        ],
    )


@pytest.mark.parametrize(
    "broken", [ONE[:-1], ONE + " tail", f"{ONE}\n[]", b'{"a":"\xff"}']
)
def test_malformed_member_fails_build_and_preserves_snapshot(
    snapshots, tmp_path, broken
):
    load.build_snapshot(
        write_zip(tmp_path / "good/a.zip", {"s/NCT0001.json": ONE}), snapshots
    )
    folder = write_zip(
        tmp_path / "bad/b.zip", {"s/NCT0002.json": TWO, "s/NCT0003.json": broken}
    )

    with pytest.raises(MalformedInputError, match="s/NCT0003.json in b.zip"):
        load.build_snapshot(folder, snapshots)
    assert_same_rows(read_built_snapshot(snapshots), [("NCT0001", "NCT00010001", ONE)])


def test_build_fails_on_corrupt_archive_or_missing_folder(snapshots, tmp_path):
    folder = write_zip(
        tmp_path / "in/a.zip", {"s/NCT0001.json": ONE}, zipfile.ZIP_STORED
    )
    archive = Path(folder, "a.zip")
    archive.write_bytes(archive.read_bytes().replace(b"RECRUITING", b"XXXXXXXXXX"))

    with pytest.raises(PySparkException, match="Bad CRC"):
        load.build_snapshot(folder, snapshots)
    with pytest.raises(MissingInputError):
        load.build_snapshot(f"{tmp_path}/nowhere", snapshots)
    with pytest.raises(MissingInputError):
        read_snapshot(snapshots)


def test_single_archive_is_read_in_parallel(spark, tmp_path):
    members = {f"s/{i}.json": make_study_json(str(i)) for i in range(300)}
    folder = write_zip(tmp_path / "a.zip", members)
    entries_df = archives.list_members(archives.list_archives(spark, folder), folder)
    contents_df = archives.read_members(entries_df, folder, run_bytes=1000)

    rows = contents_df.selectExpr(
        "file_path", "string(content)", "spark_partition_id()"
    ).collect()
    assert_same_rows([row[:2] for row in rows], members.items())
    assert len({row[2] for row in rows}) >= 4


def test_large_bucket_is_split_into_files_sorted_by_id(
    snapshots, tmp_path, as_if_large
):
    nct_ids = [f"NCT0001{i * 37 % 200:04d}" for i in range(200)]
    members = {
        f"s/NCT0001-{i}.json": make_study_json(nct_id)
        for i, nct_id in enumerate(nct_ids)
    }
    commit = load.build_snapshot(write_zip(tmp_path / "in/a.zip", members), snapshots)

    ids_by_file = read_ids_by_file(f"{commit.folders['rows']}/bucket=NCT0001")
    assert len(ids_by_file) > 1
    assert sum(ids_by_file, []) == sorted(nct_ids)


@pytest.mark.parametrize("piece_bytes", [10**6, len(ONE) + 1, 777])
def test_loads_valid_records_and_reports_rejected_files(
    snapshots, tmp_path, data_folder, piece_bytes
):
    lines = "".join(f"{make_study_json(f'NCT0003{i:04d}')}\n" for i in range(40))
    extra_contents = [
        "",
        lines,
        f"\n{lines}{' ' * 2000}\n{ONE}",
        lines + ONE[:-1],
        lines + "{\n}",
    ]
    rows = data_folder("odd").tables["study_files"] + [
        {"file_path": f"{i}.json", "content": text}
        for i, text in enumerate(extra_contents)
    ]
    folder = write_files(
        tmp_path / "in", {row["file_path"]: row["content"] for row in rows}
    )

    for _ in range(2):
        load.load_valid_records(folder, snapshots, piece_bytes=piece_bytes)
    columns = ("file_path", "record_number", "nct_id", "study_record", "bucket")
    expected = [(*record, b.bucket(record[2])) for record in iter_json_records(rows)]
    assert_same_rows(read_snapshot(snapshots).select(*columns), expected)

    layouts = [(row["file_path"], *parse_file_layout(row["content"])) for row in rows]
    rejected = [
        (path, reason)
        for path, reason, records in layouts
        if path.endswith(".json") and not records
    ]
    assert_same_rows(load.read_rejected_files(snapshots), rejected)


@pytest.mark.parametrize("path", ["../outside.json", "/etc/hostname"])
def test_read_files_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(PySparkException, match="does not lie below"):
        read_files(
            spark.createDataFrame([(path,)], ["file_path"]), str(tmp_path)
        ).collect()


def test_json_lines_are_parsed_strictly(spark, tmp_path):
    valid_folder = write_files(tmp_path / "good", {"a.jsonl": f"{ONE}\r\n \n{{}}"})
    assert_same_rows(
        read_json_lines(spark, valid_folder), [("NCT00010001", ONE), (None, "{}")]
    )

    malformed_folder = write_files(
        tmp_path / "bad", {"b.jsonl": f"{ONE}\n{TWO} tail\n"}
    )
    with pytest.raises(PySparkException, match="b.jsonl"):
        read_json_lines(spark, malformed_folder).count()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_conversion_preserves_values_and_infers_types(spark, tmp_path, line_end):
    header = "title,day,count,rate,ok,a.b,long"
    records = [
        '"a, ""b""\nc\\",2024-01-02,3,1,true,,1',
        " é\\n ,2024-01-03,3000000000,0.5,FALSE,,123456789012345678901234567890",
        '"",,,,,"",',
        "#NULL,,-1,1e3,,,",
    ]
    files = {"a.csv": line_end.join([header, *records]), "b.csv": header + line_end}
    df = csv_to_parquet(spark, write_files(tmp_path / "in", files), f"{tmp_path}/out")

    assert df.columns == header.split(",")
    expected_types = "string string bigint double boolean string string"
    assert [type_name for _, type_name in df.dtypes] == expected_types.split()
    assert_same_rows(
        df,
        [
            ('a, "b"\nc\\', "2024-01-02", 3, 1.0, True, None, "1"),
            (" é\\n ", "2024-01-03", 3 * 10**9, 0.5, False, None, "1234567890" * 3),
            (None,) * 7,
            ("#NULL", None, -1, 1000.0, None, None, None),
        ],
    )


@pytest.mark.parametrize(("piece_bytes", "glob"), [(31, ""), (500, "/*.txt")])
def test_large_csv_is_split_only_at_record_boundaries(
    spark, tmp_path, piece_bytes, glob
):
    rng, buffer = random.Random(1), io.StringIO()
    cells = (
        "".join(rng.choices('é",\r\n\\', k=rng.randint(1, 30))) for _ in range(150)
    )
    records = [(str(i), cell) for i, cell in enumerate(cells)]
    csv.writer(buffer).writerows([("n", "cell"), *records])
    folder = write_files(
        tmp_path / "in put", {"a.txt": buffer.getvalue(), "b.txt": "n,cell\nx,y"}
    )

    df = read_csv_text(spark, folder + glob, piece_bytes)
    assert_same_rows(df, [*records, ("x", "y")])
    assert df.selectExpr("spark_partition_id()").distinct().count() > 3


def test_csv_conversion_never_overwrites(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "n\n1\n"})
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        csv_to_parquet(spark, folder, folder)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_applies_type_overrides_and_preserves_quoted_newlines(
    spark, tmp_path, line_end
):
    records = [
        "id,title,status,rate,note",
        '00123,007,true,0,"a\r\nb"',
        '456,1e3,false,1,"\n\r"',
    ]
    folder = write_files(tmp_path / "in", {"a.csv": line_end.join(records)})
    df = csv_to_parquet(
        spark, folder, f"{tmp_path}/out", {"status": "string", "rate": "double"}
    )

    assert [type_name for _, type_name in df.dtypes] == ["string"] * 3 + [
        "double",
        "string",
    ]
    expected = [
        ("00123", "007", "true", 0.0, "a\r\nb"),
        ("456", "1e3", "false", 1.0, "\n\r"),
    ]
    assert_same_rows(df, expected)


def test_rejects_mismatched_csv_headers(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "x,y\n1,2\n", "b.csv": "y,x\n1,2\n"})
    with pytest.raises(PySparkException, match="b.csv has the header"):
        read_csv_text(spark, folder).collect()


def test_strict_build_reports_all_malformed_files_without_committing(
    snapshots, tmp_path
):
    indented = ONE.replace(", ", ",\n  ")
    files = {
        "s/NCT0001.json": indented,
        "s/NCT0002.json": TWO[:-1],
        "t/NCT0003.json": f"{TWO}\n[",
    }
    folder = write_files(
        tmp_path / "in", {**files, "s/deeper/NCT0004.json": "not read"}
    )
    with pytest.raises(
        MalformedInputError, match="(?s)s/NCT0002.json.*t/NCT0003.json"
    ) as exc_info:
        load.build_snapshot_from_files(folder, snapshots)
    with pytest.raises(MalformedInputError, match="1 unreadable"):
        load.build_snapshot_from_files(
            folder, snapshots, excluded=exc_info.value.files.limit(1)
        )
    assert snapshots.history() == []

    for _ in range(2):
        load.build_snapshot_from_files(folder, snapshots, excluded=exc_info.value.files)
    assert_same_rows(
        read_built_snapshot(snapshots), [("NCT0001", "NCT00010001", indented)]
    )


def test_document_over_size_limit_is_rejected_as_oversize(
    snapshots, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_files, "MAX_DOCUMENT_BYTES", 1000)
    files = {
        "huge.json": ONE.replace(", ", "," + "\n" * 500),
        "lines.json": f"{ONE}\n" * 9,
    }
    load.load_valid_records(
        write_files(tmp_path / "in", files), snapshots, piece_bytes=100
    )
    assert_same_rows(load.read_rejected_files(snapshots), [("huge.json", "oversize")])
    assert read_snapshot(snapshots).count() == 9


def test_large_member_is_read_in_chunks_with_strict_validation(spark, tmp_path):
    def read_as_chunks(name, text):
        folder = write_zip(tmp_path / name / "a.zip", {"lines.json": text})
        entries_df = archives.list_members(
            archives.list_archives(spark, folder), folder
        )
        return archives.read_members(entries_df, folder, piece_bytes=1000)

    lines = "".join(f"{make_study_json(str(i))}\n" for i in range(1, 41))
    chunks_df = read_as_chunks("good", lines)
    assert max(len(row["content"]) for row in chunks_df.collect()) < 1500
    records_df = json_files.materialize_strict_records(chunks_df).select(
        "record_number", "nct_id"
    )
    assert_same_rows(records_df, [(i, str(i)) for i in range(1, 41)])
    with pytest.raises(MalformedInputError, match="lines.json in a.zip"):
        json_files.materialize_strict_records(read_as_chunks("bad", lines + ONE[:-1]))


@pytest.mark.parametrize("zip64_from", [0, zipfile.ZIP64_LIMIT])
def test_zip_central_directory_is_read_incrementally(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {f"é/{n}.json": make_study_json(str(n)).encode() for n in range(50)}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.comment = b"a comment"
        for name, content in members.items():
            archive.writestr(name, content)
    directory_stream, member_stream = (
        io.BytesIO(b"a stub in front" + buffer.getvalue()) for _ in range(2)
    )

    offsets = []
    for entry in read_central_directory(directory_stream):
        offsets.append(directory_stream.tell())
        assert open_member(member_stream, entry).read() == members.pop(entry.file_path)
    assert not members and len(set(offsets)) == 50
    with pytest.raises(zipfile.BadZipFile):
        next(read_central_directory(io.BytesIO(buffer.getvalue()[:-200])))


def test_nested_folders_are_listed_in_parallel(spark, tmp_path):
    files = {f"one/only/{i}/{name}": "" for i in range(30) for name in ("a", "_b")}
    listing_df = list_files(spark, write_files(tmp_path, {**files, "top": "xy"}))
    assert_same_rows(
        listing_df.select("file_path", "size"), [("top", 2), *((p, 0) for p in files)]
    )
    assert (
        max(Counter(Path(file).parent for file in listing_df.inputFiles()).values())
        >= 4
    )
