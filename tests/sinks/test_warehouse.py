import pytest
from pyspark.errors import PySparkException

from reelyard.cli import main
from reelyard.filesystem import HadoopFolder
from reelyard.scratch import materialize
from reelyard.session import map_concurrently
from reelyard.sinks.keyed import KeyedTable
from reelyard.sinks.warehouse import TableVersion, Warehouse
from tests.support.frames import to_multiset


def ids(df):
    return sorted(row.id for row in df.collect())


def test_replacing_table_from_itself_preserves_snapshot_and_other_tables(
    spark, warehouse
):
    warehouse.live.replace({"a": spark.range(3), "b": spark.range(1)})
    snapshot_df = warehouse.live.read("a")
    warehouse.live.replace({"a": snapshot_df.where("id > 1")})

    reopened = Warehouse(spark, warehouse.root).live
    assert (ids(reopened.read("a")), ids(reopened.read("b")), ids(snapshot_df)) == (
        [2],
        [0],
        [0, 1, 2],
    )
    assert reopened.tables()["a"].rows == 1


def test_multi_table_replace_is_atomic(spark, warehouse):
    warehouse.live.replace({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(PySparkException):
        warehouse.live.replace(
            {
                "a": spark.range(5),
                "b": spark.range(5).selectExpr("int(raise_error('lost')) AS id"),
            }
        )
    assert ids(warehouse.live.read("a")) == ids(warehouse.live.read("b")) == [0]


def test_concurrent_commits_preserve_all_tables(spark, warehouse):
    version = warehouse.live.draft("a", spark.range(1))
    map_concurrently(
        spark,
        lambda table: Warehouse(spark, warehouse.root).live.commit({table: version}),
        "abcdefgh",
    )
    assert set(warehouse.live.tables()) == set("abcdefgh")


def test_uncommitted_draft_is_not_readable(spark, warehouse):
    warehouse.live.draft("a", spark.range(1))
    with pytest.raises(LookupError, match="live.a"):
        warehouse.live.read("a")


def test_cli_lists_current_tables_and_unused_folders_separately(
    spark, warehouse, capsys
):
    old, new, uncommitted = (
        warehouse.live.draft("a", spark.range(size)) for size in (1, 2, 3)
    )
    warehouse.live.commit({"a": old})
    warehouse.live.commit({"a": new})

    main(["tables", warehouse.root])
    assert capsys.readouterr().out == "live.a: 2 rows\n"
    main(["tables", warehouse.root, "--unused"])
    unused = {
        f"{warehouse.root}/{folder}" for folder in old.folders + uncommitted.folders
    }
    assert set(capsys.readouterr().out.splitlines()) == unused


def test_latest_commit_lookup_needs_few_existence_checks(spark, warehouse, monkeypatch):
    for row_count in range(70):
        warehouse.live.commit({"a": TableVersion([], {}, row_count)})
        assert Warehouse(spark, warehouse.root).live.tables()["a"].rows == row_count
    lookups = []
    monkeypatch.setattr(
        HadoopFolder,
        "has",
        lambda folder, name, has=HadoopFolder.has: lookups.append(name)
        or has(folder, name),
    )
    assert (
        Warehouse(spark, warehouse.root).live.tables()["a"].rows == 69
        and len(lookups) <= 14
    )


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    assert folder.write_new("1.json", "first") and not folder.write_new(
        "1.json", "second"
    )
    assert folder.read_text("1.json") == "first"


def test_tables_can_be_queried_in_sql(spark, warehouse):
    drafts = warehouse.live.draft_all({"a": spark.range(2), "b": spark.range(5, 6)})
    warehouse.live.commit(
        {"a": drafts["a"], "both": drafts["a"].extended_by(drafts["b"])}
    )
    KeyedTable(warehouse.live, "keyed", ["id"], ["id"]).merge(
        spark.range(1).selectExpr("id", "'x' AS value")
    )
    warehouse.register_views()
    assert ids(spark.sql("SELECT id FROM live.both EXCEPT SELECT id FROM live.a")) == [
        5
    ]


def test_scratch_tables_are_written_to_shared_dir(spark):
    files = materialize(spark.range(1)).inputFiles()
    shared_uri = HadoopFolder(
        spark,
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir(),
    ).uri
    assert files and all(
        HadoopFolder(spark, file).uri.startswith(shared_uri) for file in files
    )


def test_small_merges_do_not_rewrite_base_files(spark, warehouse):
    table = KeyedTable(
        warehouse.live, "state", ["id"], ["version"], max_change_folders=2
    )
    expected = dict.fromkeys(range(100), 5)
    table.merge(spark.createDataFrame(expected.items(), "id int, version int"))
    initial_folders = warehouse.live.tables()["state_base"].folders

    def merge_and_verify(rows):
        table.merge(spark.createDataFrame(rows, "id int, version int"))
        for key, version in rows:
            expected[key] = max(expected.get(key, 0), version)
        assert to_multiset(table.read()) == to_multiset(expected.items())
        return warehouse.live.tables()

    for rows in ([(1, 7), (1, 6), (200, 1)], [], [(1, 7), (2, 3)], [(1, 6), (3, 9)]):
        tables = merge_and_verify(rows)
        assert (
            tables["state_base"].folders == initial_folders
            and len(tables["state_changes"].folders) <= 2
        )

    tables = merge_and_verify([(key, 8) for key in range(30)])
    assert (
        tables["state_base"].folders != initial_folders
        and tables["state_changes"].folders == []
    )
