from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import bag, counting_reads, make_df, rows
from touchline.operators.pruning import build_key_range_filter
from touchline.sources import files
from touchline.sources.commits import CommitFolder, UpsertTable
from touchline.sources.database import Database
from touchline.sources.scratch import materialize, scratch_scope, get_shared_folder
from touchline.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse


def failing_rows(spark):
    return spark.range(8, numPartitions=8).selectExpr(
        "if(id = 7, raise_error('lost'), id) AS id"
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_path = files.qualify_path(spark, get_shared_folder(spark)).removeprefix(
        "file:"
    )
    assert all(shared_path in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert outer_df.count() == 3


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    folder = CommitFolder(spark, str(tmp_path))
    (tmp_path / "notes.txt").write_text("left here by someone else")
    folder.write(spark.range(1))
    with pytest.raises(PySparkException):
        folder.write(failing_rows(spark))
    assert rows(folder.read_newest()) == rows(folder.read_all()) == [(0,)]


def test_repeated_commit_is_idempotent(spark, tmp_path):
    folder = CommitFolder(spark, str(tmp_path))
    for commit_number in (0, 1, 1):
        folder.write(spark.range(commit_number, commit_number + 1), commit_number)
    assert sorted(rows(folder.read_all())) == [(0,), (1,)]
    assert rows(folder.read_newest(before=1)) == [(0,)]


def test_commit_label_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        CommitFolder(spark, str(tmp_path)).write(spark.range(1), label="../elsewhere")


def test_upsert_replaces_all_rows_for_key_across_compactions(spark, tmp_path):
    batches = [
        [("a", 1), ("a", 2), (None, 3), ("b", 4)],
        [("a", 5), (None, 6)],
        [("c", 7), ("b", 8), ("b", 8)],
        [("a", 9)],
        [(None, 10), ("d", 11)],
    ]
    table = UpsertTable(spark, str(tmp_path), ["key"], fold=2)
    snapshots = [[]]
    for batch_id, batch in enumerate(batches):
        keys, values = zip(*batch)
        table.upsert(make_df(spark, key=keys, value=values), batch_id)
        snapshots.append([row for row in snapshots[-1] if row[0] not in keys] + batch)
        assert bag(rows(table.read())) == bag(snapshots[-1])
    assert [base.number for base in table.bases.commits()] == [3, 1]
    assert bag(rows(table.read(before=3))) == bag(snapshots[3])
    assert rows(table.read(only=make_df(spark, key=["c", "c", "z"]))) == [("c", 7)]


def test_small_batch_avoids_full_table_scan(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.replace(
        spark.range(2_000_000).selectExpr("concat('k', id) AS key", "1L AS total"), 0
    )
    keys = [f"k{1_900_000 + n}" for n in range(7)] + ["k5", "new", None]
    with counting_reads(spark) as read_counts:
        totals = table.add(make_df(spark, key=keys, total=[10] * 10), 1)
    assert bag(rows(totals)) == bag(zip(keys, [11] * 8 + [10] * 2))
    assert 0 < read_counts[0] < 100_000


def test_key_range_filter_excludes_gaps_between_ranges(spark):
    keys = [f"k{n:06}" for n in (7, *range(900_000, 905_000))]
    df = spark.range(1_000_000).selectExpr("format_string('k%06d', id) AS key")
    assert sorted(
        rows(df.filter(build_key_range_filter(make_df(spark, key=keys), ["key"])))
    ) == [(key,) for key in keys]


def test_key_range_filter_handles_special_characters_and_nulls(spark):
    texts = ["", "it's", "\\", "${spark.master}", "\0\n", None]
    keys = make_df(spark, a=texts, b=[1, -2, 3, 4, None, 6])
    assert keys.filter(build_key_range_filter(keys, ["a", "b"])).count() == 6


def test_table_stays_readable_during_concurrent_schema_changes(spark):
    warehouse = Warehouse.temporary(spark)

    def replace_table(times):
        for i in range(times):
            warehouse.replace(GOLD, "t", spark.range(1).toDF(f"c{i}"))

    replace_table(1)
    with ThreadPoolExecutor(1) as pool:
        writer = pool.submit(replace_table, 8)
        while not writer.done():
            assert len(warehouse.read(GOLD, "t").columns) == 1
    writer.result()


def test_namespaces_are_trimmed_and_fall_back_to_default(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path), {BRONZE: "  landing ", SILVER: None}, "main"
    )
    assert warehouse.namespaces == {BRONZE: "landing", SILVER: "main", GOLD: "main"}


def test_replacing_table_refreshes_views_and_caches(spark):
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(BRONZE, "t", make_df(spark, a=[1]))
    warehouse.define_view(SILVER, "v", f"SELECT a FROM {warehouse.name(BRONZE, 't')}")
    warehouse.cache(BRONZE, "t")
    original_df = warehouse.read(BRONZE, "t")
    assert rows(warehouse.read(SILVER, "v")) == [(1,)]

    warehouse.replace(BRONZE, "t", make_df(spark, a=[2]))
    assert rows(warehouse.read(SILVER, "v")) == [(2,)]
    warehouse.replace(BRONZE, "t", make_df(spark, b=["new"], a=[3]))
    assert rows(warehouse.read(BRONZE, "t")) == [("new", 3)]
    assert rows(warehouse.read(SILVER, "v")) == [(3,)]
    assert spark.catalog.isCached(warehouse.name(BRONZE, "t"))
    assert rows(original_df) == [(1,)]


def test_failed_replace_preserves_table_in_existing_and_new_namespaces(spark, tmp_path):
    path = str(tmp_path / "with space é")
    warehouse = Warehouse(spark, path, default_namespace="before_failure")
    for size in (1, 2):
        warehouse.replace(GOLD, "t", spark.range(size))
    with pytest.raises(PySparkException):
        warehouse.replace(GOLD, "t", failing_rows(spark))
    assert warehouse.read(GOLD, "t").count() == 2
    assert (
        Warehouse(spark, path, default_namespace="after_failure")
        .read(GOLD, "t")
        .count()
        == 2
    )


def test_warehouse_reads_own_table_when_catalog_location_differs(spark, tmp_path):
    def make_warehouse(name):
        return Warehouse(spark, f"{tmp_path}/{name}", default_namespace="shared")

    make_warehouse("live").replace(GOLD, "t", spark.range(1))
    make_warehouse("trial").replace(GOLD, "t", spark.range(2))
    assert make_warehouse("live").read(GOLD, "t").count() == 1


def test_replace_does_not_overwrite_managed_table_with_same_name(spark):
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(GOLD, "ours", spark.range(1))
    spark.range(5).write.saveAsTable(warehouse.name(GOLD, "theirs"))
    with pytest.raises(ValueError, match="not a table of this warehouse"):
        warehouse.replace(GOLD, "theirs", spark.range(1))
    assert spark.table(warehouse.name(GOLD, "theirs")).count() == 5


def test_jdbc_round_trip_preserves_values(spark):
    database = Database.from_session(spark, or_embedded=True)
    texts = [
        None,
        "",
        " padded ",
        "Düna \N{GRINNING FACE}",
        "x" * 50_000,
        "same",
        "same",
    ]
    expected_df = make_df(spark, key_id=[None, -5, 0, 1, 2**62, 7, 7], text=texts)
    database.replace_table("samples", spark.range(3))
    database.replace_table("samples", expected_df)
    actual_df = database.read_table(spark, "samples", split_by="key_id")
    assert actual_df.rdd.getNumPartitions() == database.connections
    assert bag(rows(actual_df)) == bag(rows(expected_df))


def test_database_reads_session_config_and_hides_password(spark, configure):
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.from_session(spark)
    # The URL and password are dummy test values.
    settings = {"url": "jdbc:postgresql://db.invalid/cups", "password": "made-up"}
    configure({f"spark.touchline.jdbc.{key}": value for key, value in settings.items()})
    database = Database.from_session(spark)
    assert {"url": database.url, **database.options} == settings
    assert "made-up" not in repr(database)
