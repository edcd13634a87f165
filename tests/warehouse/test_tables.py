"""Test that table operations are atomic: readers see the old or new rows, never a partial write."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import ParseException, SparkRuntimeException
from pyspark.sql.types import StructType

from tallyhouse import folders
from tallyhouse.warehouse import (
    BOOKKEEPING,
    Batch,
    ConcurrentChangeError,
    EmptyResultError,
    ForeignRootError,
    Table,
    TableExistsError,
    TableMissingError,
    Warehouse,
)
from tallyhouse.warehouse.columns import with_defaults
from tallyhouse.warehouse.compaction import (
    MAX_PARTS_PER_PARTITION,
    select_parts_to_compact,
)
from tallyhouse.warehouse.snapshots import Part
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.stops import Stopped, stop_before_commit
from tests.support.tables import with_failing_rows, create_df

SCHEMA = "id bigint, label string"
OLD_ROWS = [(1, "old"), (1, "old"), (2, None)]
NEW_ROWS = [(3, "new")]
WRITE_OPERATIONS = ["replace", "rebuild", "publish", "append"]


@pytest.fixture
def table(spark, warehouse):
    return warehouse.table("things").create(create_df(spark, SCHEMA, OLD_ROWS))


@pytest.fixture
def new_rows(spark):
    return create_df(spark, SCHEMA, NEW_ROWS)


def get_input_files(df):
    return {file for (file,) in df.selectExpr("input_file_name()").collect()}


def test_table_is_queryable_by_name_in_sql(spark, table):
    assert_rows_equal(
        spark.sql(f"SELECT * FROM {table.warehouse.database}.things"), OLD_ROWS
    )


def test_create_existing_table_raises_and_preserves_rows(table, new_rows):
    with pytest.raises(TableExistsError):
        table.create(new_rows)
    assert_rows_equal(table.read(), OLD_ROWS)


@pytest.mark.parametrize("change", WRITE_OPERATIONS)
def test_failed_write_preserves_rows_and_leaves_no_orphan_files(
    spark, table, new_rows, change
):
    dirs_before = folders.list_subfolders(spark, table.warehouse.root)
    with pytest.raises(SparkRuntimeException):
        getattr(table, change)(with_failing_rows(new_rows))
    assert_rows_equal(table.read(), OLD_ROWS)
    assert folders.list_subfolders(spark, table.warehouse.root) == dirs_before


def test_orphan_files_from_interrupted_write_are_ignored_and_reported(table, new_rows):
    with pytest.raises(Stopped), stop_before_commit(1):
        table.append(new_rows)
    assert_rows_equal(table.read(), OLD_ROWS)
    assert_rows_equal(table.append(new_rows).read(), OLD_ROWS + NEW_ROWS)
    assert len(table.warehouse.unused_folders()) == 1


def test_reader_keeps_its_snapshot_after_replace(table, new_rows):
    snapshot_df = table.read()
    assert_rows_equal(table.replace(new_rows).read(), NEW_ROWS)
    assert_rows_equal(snapshot_df, OLD_ROWS)


def test_replace_accepts_self_referencing_query(table):
    assert_rows_equal(table.replace(table.read().distinct()).read(), set(OLD_ROWS))


def test_replace_with_empty_df_truncates_table_and_preserves_schema(spark, table):
    table.replace(create_df(spark, "id int", []))
    assert table.read().dtypes == [("id", "bigint"), ("label", "string")]
    assert table.read().isEmpty()


def test_append_rejects_unknown_column(spark, table):
    with pytest.raises(ValueError, match="colour"):
        table.append(create_df(spark, "id bigint, colour string", NEW_ROWS))


def test_publish_uses_query_schema(table):
    table.publish(f"SELECT count(*) AS n FROM {table.full_name} -- a comment\n;")
    assert table.read().columns == ["n"]
    assert_rows_equal(table.read(), [(3,)])


def test_publish_rejects_empty_results_and_non_query_statements(table):
    with pytest.raises(EmptyResultError):
        table.publish(f"SELECT id FROM {table.full_name} WHERE id < 0")
    with pytest.raises(ParseException):
        table.publish(f"DROP VIEW {table.full_name}")
    assert_rows_equal(table.read(), OLD_ROWS)


def test_batch_is_applied_once_per_writer(table, new_rows):
    first_batch = Batch("loader", "1")
    other_writer_batch = Batch("other loader", "1")
    for batch in (first_batch, first_batch, other_writer_batch, first_batch):
        table.once(batch).append(new_rows)
    assert_rows_equal(table.read(), OLD_ROWS + NEW_ROWS * 2)
    table.compact()
    assert table.has_applied(first_batch) and not table.has_applied(
        Batch("loader", "2")
    )


def test_replayed_label_is_skipped_after_later_batches(table, new_rows):
    for label in ("secret token", "b", "secret token"):
        table.once(Batch("loader", label)).append(new_rows)
    assert_rows_equal(table.read(), OLD_ROWS + NEW_ROWS * 2)


def test_empty_append_leaves_no_new_directory(spark, table, new_rows):
    dirs_before = folders.list_subfolders(spark, table.warehouse.root)
    assert_rows_equal(table.append(new_rows.filter("id < 0")).read(), OLD_ROWS)
    assert folders.list_subfolders(spark, table.warehouse.root) == dirs_before


@pytest.mark.parametrize(("partition_by", "appends"), [(None, 200), ("day", 20)])
def test_part_count_stays_bounded_over_many_appends(
    spark, warehouse, partition_by, appends
):
    table = warehouse.table("log").declare("id bigint, day date", partition_by)
    days = [None, date(2024, 1, 1)]
    for batch_id in [*range(appends), 0, appends - 1]:
        batch_df = create_df(
            spark, "id bigint, day date", [(batch_id, day) for day in days]
        )
        table.once(Batch("loader", str(batch_id))).append(batch_df.coalesce(1))
    assert_rows_equal(
        table.read(), [(batch_id, day) for batch_id in range(appends) for day in days]
    )
    assert (
        len(get_input_files(table.read().filter("day IS NULL")))
        <= MAX_PARTS_PER_PARTITION
    )


def test_compaction_has_bounded_write_amplification():
    part_sizes, rows_rewritten = {}, 0
    for part_id in range(10_000):
        merged_size = sum(
            part_sizes.pop(part)
            for part in select_parts_to_compact(list(part_sizes), part_sizes.get)
        )
        part_sizes[Part(str(part_id))] = merged_size + 1
        rows_rewritten += merged_size
        assert len(part_sizes) <= MAX_PARTS_PER_PARTITION
    assert rows_rewritten < 6 * 10_000


@pytest.mark.parametrize("partition_by", [None, "half"])
def test_compact_uses_target_file_size(spark, warehouse, partition_by):
    df = spark.range(0, 20_000, 1, 4).selectExpr(
        "xxhash64(id) AS noise", "id % 2 AS half"
    )
    table = warehouse.table("noise").create(df, partition_by).append(df).append(df)
    assert table.compact(file_bytes=50_000).files_after > 8
    files_before, files_after = table.compact()
    assert files_before > 8 and files_after == (2 if partition_by else 1)
    assert_rows_equal(table.read(), collect_rows(df) * 3)


def test_bookkeeping_columns_are_stored_but_hidden(spark, warehouse):
    df = create_df(spark, f"id bigint, {BOOKKEEPING}note string", NEW_ROWS)
    table = warehouse.table("noted").create(df)
    table.compact()
    assert_rows_equal(spark.table(table.full_name), [(3,)])
    assert_rows_equal(table.read(bookkeeping=True), NEW_ROWS)


def test_warehouse_rejects_root_owned_by_another_database(spark, table):
    database = table.warehouse.database
    root = table.warehouse.root
    assert Warehouse(spark, database, root).unused_folders() == []
    with pytest.raises(ForeignRootError, match=database):
        Warehouse(spark, "stranger", root)
    assert not spark.catalog.databaseExists("stranger")
    # Simulate a database with the same name in another metastore.
    spark.sql(f"ALTER DATABASE {database} SET DBPROPERTIES ('tallyhouse.id' = '0123')")
    with pytest.raises(ForeignRootError):
        Warehouse(spark, database, root)


def test_write_is_rejected_after_concurrent_commit(monkeypatch, table, new_rows):
    original_write = Table._write

    def write_with_concurrent_commit(*args):
        monkeypatch.undo()
        table.append(new_rows)
        return original_write(*args)

    monkeypatch.setattr(Table, "_write", write_with_concurrent_commit)
    with pytest.raises(ConcurrentChangeError):
        table.replace(new_rows)
    assert_rows_equal(table.read(), OLD_ROWS + NEW_ROWS)


def test_clone_inherits_defaults_and_leaves_source_unchanged(spark, warehouse):
    schema = with_defaults(StructType.fromDDL(SCHEMA), label="'unlabelled'")
    source = (
        warehouse.table("source")
        .declare(schema)
        .append(create_df(spark, SCHEMA, OLD_ROWS))
    )
    ids_df = create_df(spark, "id bigint", [(9,)])
    assert_rows_equal(
        source.clone("full").append(ids_df).read(), [*OLD_ROWS, (9, "unlabelled")]
    )
    assert_rows_equal(
        source.clone("bare", with_rows=False).append(ids_df).read(), [(9, "unlabelled")]
    )
    assert_rows_equal(source.read(), OLD_ROWS)


def test_clone_is_readable_after_source_is_dropped(table):
    clone = table.clone("clone")
    table.drop()
    assert_rows_equal(clone.read(), OLD_ROWS)
    assert table.warehouse.unused_folders() == []


def test_rename_to_existing_name_raises_and_preserves_both_tables(
    warehouse, table, new_rows
):
    other_table = warehouse.table("other").create(new_rows)
    with pytest.raises(TableExistsError):
        table.rename("other")
    assert_rows_equal(other_table.read(), NEW_ROWS)
    assert_rows_equal(table.rename("free").read(), OLD_ROWS)
    assert not table.exists()


def test_drop_missing_table_raises_without_if_exists(warehouse):
    warehouse.table("missing").drop(if_exists=True)
    with pytest.raises(TableMissingError):
        warehouse.table("missing").drop()


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("date", [date(2024, 1, 1), None, date(1, 1, 1)]),
        ("string", ["a/b=c %41'\\", None, "plain"]),
        ("boolean", [False, None, True]),
        ("int", [0, None, -1]),
    ],
)
def test_replace_partitions_does_not_rewrite_other_partitions(
    spark, warehouse, kind, values
):
    replaced, dropped, unchanged = values
    schema = f"part {kind}, version int"
    table = warehouse.table("parts").create(
        create_df(spark, schema, [(v, 1) for v in values]), "part"
    )
    files_before = get_input_files(table.read())
    table.replace_partitions(
        create_df(spark, schema, [(replaced, 2)]), [replaced, dropped]
    )
    assert_rows_equal(table.read(), [(replaced, 2), (unchanged, 1)])
    assert len(files_before & get_input_files(table.read())) == 1


def test_attached_files_are_never_modified(spark, warehouse, tmp_path, new_rows):
    create_df(spark, SCHEMA, OLD_ROWS).write.parquet(str(tmp_path), mode="append")
    files_before = sorted(tmp_path.iterdir())
    table = warehouse.table("attached").attach(str(tmp_path), SCHEMA)
    assert_rows_equal(table.append(new_rows).read(), OLD_ROWS + NEW_ROWS)
    table.replace(new_rows).drop()
    assert sorted(tmp_path.iterdir()) == files_before


def test_unused_folders_lists_only_versions_older_than_previous(table, new_rows):
    root = Path(table.warehouse.root.removeprefix("file:"))
    (first_version_dir,) = root.glob("things-*")
    (root / "someone_elses").mkdir()
    assert table.replace(new_rows).warehouse.unused_folders() == []
    assert table.replace(new_rows).warehouse.unused_folders() == [
        f"file:{first_version_dir}"
    ]


@pytest.mark.parametrize("name", ["", "../up", "a b", "a`; DROP"])
def test_rejects_table_names_unsafe_in_paths_or_sql(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.table(name)
