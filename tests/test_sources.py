import csv
import json
import os
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from starsift.sources import scratch, warehouse
from starsift.sources.database import Database, embedded_database
from starsift.sources.files import Location
from starsift.sources.page_files import read_page_files
from starsift.sources.partitions import Partitioning
from starsift.sources.reports import read_report, write_report
from starsift.sources.versions import FINISHED_MARKER
from starsift.sources.warehouse import Warehouse
from starsift.tables import Table
from tests.support.compare import assert_same_rows, values
from tests.support.failures import stopped_while_writing
from tests.support.rows import hour

UNKEYED_TABLE = Table("plain", "id BIGINT, name STRING")
KEYED_TABLE = Table("keyed", UNKEYED_TABLE.schema, key=("id",))


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), UNKEYED_TABLE.schema)


@pytest.fixture
def tables(spark, tmp_path, rows):
    for table in (UNKEYED_TABLE, KEYED_TABLE):
        rows((1, "input"), (2, "input")).write.parquet(
            str(tmp_path / "in" / f"{table.name}.parquet")
        )
    return Warehouse(spark, str(tmp_path / "in"), str(tmp_path / "out put"))


def id_name_pairs(rows):
    return values(rows, "id", "name")


def test_writes_overlay_input_without_modifying_it(tables, rows):
    original = tables.read(UNKEYED_TABLE)
    tables.append(UNKEYED_TABLE, rows((2, "added")))
    assert id_name_pairs(tables.read(UNKEYED_TABLE)) == [
        (1, "input"),
        (2, "added"),
        (2, "input"),
    ]

    tables.replace(UNKEYED_TABLE, rows((3, "whole")))
    tables.append(UNKEYED_TABLE, rows((4, "added")))
    assert id_name_pairs(tables.read(UNKEYED_TABLE)) == [(3, "whole"), (4, "added")]
    assert id_name_pairs(original) == [(1, "input"), (2, "input")]


def test_keyed_appends_upsert_and_are_compacted(tables, rows, monkeypatch):
    monkeypatch.setattr(warehouse, "MAX_PENDING_CHANGES", 2)
    for name in ("c", "b", "a"):
        tables.append(KEYED_TABLE, rows((2, name)))
        assert id_name_pairs(tables.read(KEYED_TABLE)) == [(1, "input"), (2, name)]
    assert len(tables.current_folders(KEYED_TABLE)) == 2


@pytest.mark.parametrize("partitioning", [None, Partitioning("rest", "id", "{} % 3")])
def test_upserts_deletes_and_compaction_match_reference_dict(
    spark, tables, rows, monkeypatch, partitioning
):
    monkeypatch.setattr(warehouse, "MAX_PENDING_CHANGES", 2)
    table, expected = replace(KEYED_TABLE, partitioning=partitioning), {
        1: "input",
        2: "input",
    }
    for index, step in enumerate(
        [[4], [4, 3], [-1], {2}, [5], {4, -1}, None, [1], {3}, [3, 6]]
    ):
        if isinstance(step, list):
            tables.append(table, rows(*((id, str(index)) for id in step)))
            expected |= dict.fromkeys(step, str(index))
        elif step:
            tables.retire(table, rows(*((id, expected.pop(id)) for id in step)))
        else:
            tables.compact(table)
        reopened = Warehouse(spark, tables.input_dir, tables.output_dir)
        assert id_name_pairs(reopened.read(table)) == sorted(expected.items())
        assert values(reopened.matching(table, spark.range(2, 4)), "id") == sorted(
            expected.keys() & {2, 3}
        )


def test_version_can_expire_once_all_its_partitions_are_superseded(tables, rows):
    table = replace(KEYED_TABLE, partitioning=Partitioning("rest", "id", "{} % 2"))
    for id in (2, 1, 3):
        tables.retire(table, rows((id, None)))
    assert [
        Path(folder).name.split("-")[0][-1] for folder in tables.current_folders(table)
    ] == ["1", "3"]
    assert tables.read(table).isEmpty()


def test_unkeyed_appends_use_tiered_compaction_without_rewriting_input(
    tables, spark, monkeypatch
):
    monkeypatch.setattr(warehouse, "MAX_PENDING_CHANGES", 3)
    for row_id in range(3, 17):
        tables.labelled(str(row_id)).append(
            UNKEYED_TABLE, spark.sql(f"SELECT {row_id}L AS id, 'added' AS name")
        )
    folders = tables.current_folders(UNKEYED_TABLE)
    assert [folder.rpartition("=")[2].split("-")[1] for folder in folders] == [
        "folded2",
        "folded1",
        "added",
        "added",
    ]
    assert values(tables.read(UNKEYED_TABLE), "id") == list(range(1, 17))
    assert values(spark.read.parquet(folders[0]), "id") == list(range(3, 12))


def test_warns_once_per_session_when_skew_join_is_disabled(spark, caplog):
    misconfigured_session = spark.newSession()
    misconfigured_session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    for session in (spark, misconfigured_session, misconfigured_session):
        Warehouse(session, "in", "out")
    assert [message.rpartition(" ")[2] for message in caplog.messages] == [
        "spark.sql.adaptive.skewJoin.enabled=true"
    ]


def test_uncommitted_write_is_not_visible_to_readers(tables, rows):
    tables.replace(UNKEYED_TABLE, rows((1, "finished")))
    with stopped_while_writing(UNKEYED_TABLE):
        tables.replace(UNKEYED_TABLE, rows((1, "unfinished")))
    assert id_name_pairs(tables.read(UNKEYED_TABLE)) == [(1, "finished")]
    assert id_name_pairs(
        tables.replace(UNKEYED_TABLE, rows((1, "retried")))
    ) == id_name_pairs(tables.read(UNKEYED_TABLE))


def test_version_listing_is_cached_until_another_writer_commits(
    spark, tables, monkeypatch
):
    listed_paths = []
    list_children = Location.children
    monkeypatch.setattr(
        Location,
        "children",
        lambda location, **kwargs: listed_paths.append(location.path)
        or list_children(location, **kwargs),
    )

    for batch_id in range(100):
        version_path = tables.labelled(str(batch_id)).publish(
            UNKEYED_TABLE, os.makedirs
        )
        assert tables.current_folders(UNKEYED_TABLE) == [version_path]
    assert len(listed_paths) == 1

    other_writer_path = Warehouse(spark, tables.input_dir, tables.output_dir).publish(
        UNKEYED_TABLE, os.makedirs
    )
    assert tables.current_folders(UNKEYED_TABLE) == [
        other_writer_path
    ] and tables.labelled("7").has_written(UNKEYED_TABLE)
    assert len(listed_paths) == 3


def test_table_is_writable_after_version_claims_expire(tables):
    folder = Path(tables.folder(UNKEYED_TABLE))
    for version in ("version=000000007-whole", "version=000000008-whole"):
        (folder / version).mkdir(parents=True)
    (folder / "version=000000007-whole" / FINISHED_MARKER).touch()
    assert tables.current_folders(UNKEYED_TABLE) == [
        f"{folder}/version=000000007-whole"
    ]
    assert (
        tables.publish(UNKEYED_TABLE, os.makedirs)
        == f"{folder}/version=000000009-whole"
    )


def test_labelled_writes_are_idempotent(tables, rows):
    run_warehouse = tables.labelled("2025-06-01 a/b")
    assert not run_warehouse.has_written(UNKEYED_TABLE)
    for name in ("first", "replayed"):
        assert id_name_pairs(run_warehouse.append(UNKEYED_TABLE, rows((3, name)))) == [
            (3, "first")
        ]
    assert run_warehouse.has_written(UNKEYED_TABLE) and not tables.labelled(
        "2025"
    ).has_written(UNKEYED_TABLE)
    assert tables.read(UNKEYED_TABLE).count() == 3


def test_id_high_water_marks_track_appends(tables, rows):
    missing_table = Table("absent", UNKEYED_TABLE.schema)
    assert tables.id_marks({missing_table: "id"}).highest == ()
    for appended_id, expected_marks in ((-5, (-5, 2)), (9, (-5, 9)), (3, (-5, 9))):
        tables.append(UNKEYED_TABLE, rows((appended_id, "added")))
        assert (
            tables.id_marks({UNKEYED_TABLE: "id", missing_table: "id"}).highest
            == expected_marks
        )


def test_reading_missing_table_raises_unless_missing_ok(tables):
    missing_table = Table("absent", UNKEYED_TABLE.schema)
    assert tables.read(missing_table, missing_ok=True).collect() == []
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        tables.read(missing_table)


def test_scratch_uses_configured_folder_and_preserves_unrelated_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    (tmp_path / "other.txt").touch()
    with scratch.scratch_scope(spark):
        assert scratch.materialize(spark.range(3)).count() == 3
        assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "other.txt"
    ]


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch._shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch._shared_folder(make_cluster_session({}))


def test_csv_report_round_trip(spark, rows, tmp_path):
    report = rows(
        *enumerate(['Миші, "комбо"', " padded ", "", None, "back\\slash", "two\nlines"])
    )
    write_report(report.orderBy("id"), str(tmp_path / "report"))

    assert_same_rows(
        read_report(spark, str(tmp_path / "report"), UNKEYED_TABLE.schema), report
    )
    (csv_path,) = (tmp_path / "report").glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["id", "name"],
            *([str(id), name or ""] for id, name in id_name_pairs(report)),
        ]


def test_read_page_files_handles_truncated_and_missing_files(spark, tmp_path):
    (tmp_path / "pages").mkdir()
    # Synthetic page truncated in the middle of a multi-byte UTF-8 character.
    (tmp_path / "pages" / "a b+ж.html").write_bytes(
        "<p>рядок\r\n<p>two ж".encode()[:-1]
    )
    entries = [
        {"snapshot_id": id, "fetched_at": "2025-06-01T01:00:00Z", "file": filename}
        for id, filename in enumerate(["a b+ж.html", "lost.html", None])
    ]
    (tmp_path / "index.jsonl").write_text("\n".join(map(json.dumps, entries)))

    pages = read_page_files(
        spark, str(tmp_path / "index.jsonl"), str(tmp_path / "pages")
    )

    assert values(pages, "snapshot_id", "html") == [
        (0, "<p>рядок\r\n<p>two �"),
        (1, None),
        (2, None),
    ]
    assert set(values(pages, "fetched_at")) == {hour(1)}


def test_database_reads_are_complete_and_balanced_with_skewed_ids(spark, rows):
    ids = [-(2**63), 2**63 - 1, *range(-50, 150), *range(10**15, 10**15 + 200)]
    names = [None, "", " a ", "😀" * 40_000, *map(str, ids)]
    items = rows(*zip(ids, names))
    with embedded_database(spark) as embedded:
        database = Database(spark, embedded.url, readers=4, min_rows_per_reader=1)
        database.write("items", items)
        database.write("nothing", rows())

        assert_same_rows(database.read("items"), items)
        assert database.read("nothing").isEmpty()
        partition_sizes = values(
            database.read("items")
            .selectExpr("spark_partition_id()")
            .groupBy(1)
            .count(),
            "count",
        )
        assert len(partition_sizes) > 2 and max(partition_sizes) <= len(ids) / 2
