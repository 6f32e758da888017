"""Tests for raw table schema validation and atomic table writes."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, least, lit, nullif, raise_error

from tests.support.compare import collect_sorted_rows
from tillvoice.sources.files import CommitLog, Location
from tillvoice.sources.keyed import KeyedTable
from tillvoice.sources.raw import SourceError, Sources
from tillvoice.sources.tables import Table
from tillvoice.sources.workspace import materialize, materialized, get_shared_folder

JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))


def test_schema_check_reports_all_missing_columns_and_type_mismatches(sources_of):
    sources = sources_of()
    sources.check()
    stores = pq.read_table(sources.path("dim_store"))
    invalid_stores = stores.drop_columns("state").set_column(
        0, "store_id", stores["store_name"]
    )
    pq.write_table(invalid_stores, sources.path("dim_store"))
    with pytest.raises(
        SourceError, match="store_id must be bigint but is string.*state.*missing"
    ):
        sources.check()


def test_schema_check_reports_missing_table(spark, tmp_path):
    with pytest.raises(SourceError, match="order_lines cannot be read"):
        Sources(spark, str(tmp_path)).check()


def test_reads_raw_table_from_catalog(spark, sources_of):
    stores_df = sources_of(dim_store=[{"store_id": 7}]).stores
    sources = Sources(spark, sources_of().folder, catalog={"dim_store": "shops"})
    stores_df.select(lit(1).alias("extra"), "*").createOrReplaceTempView("shops")
    sources.check()
    assert (
        collect_sorted_rows(sources.stores) == collect_sorted_rows(stores_df)
        and sources.fingerprint() is None
    )
    stores_df.drop("state").createOrReplaceTempView("shops")
    with pytest.raises(SourceError, match="dim_store.state"):
        sources.check()


def test_replace_overwrites_rows_and_keeps_previous_version_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    previous_df = table.replace(spark.range(2))
    table.replace(previous_df.select((col("id") + 10).alias("id")))
    assert collect_sorted_rows(table.read()) == [(10,), (11,)]
    assert (
        collect_sorted_rows(previous_df)
        == collect_sorted_rows(table.read(version=1))
        == [(0,), (1,)]
    )
    assert collect_sorted_rows(spark.read.parquet(*table.unused_folders())) == [
        (0,),
        (1,),
    ]


def test_failed_write_or_audit_preserves_previous_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1), note={"run": 1})
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(spark.range(5).where(raise_error("disk on fire").isNull()))
    with pytest.raises(ValueError):
        table.replace(spark.range(5), audit=Mock(side_effect=ValueError))
    assert (collect_sorted_rows(table.read()), table.note()) == ([(0,)], {"run": 1})


def test_replace_partitions_keeps_other_partitions_and_drops_empty_ones(
    spark, tmp_path
):
    def make_df(*months, value):
        return spark.createDataFrame(
            [(month, value) for month in months], "month date, value int"
        )

    table = Table(spark, str(tmp_path), partition_by="month")
    table.replace(make_df(JANUARY, FEBRUARY, MARCH, value=1))
    table.replace_partitions(make_df(JANUARY, FEBRUARY, value=2), [FEBRUARY, MARCH])
    assert collect_sorted_rows(table.read()) == [(JANUARY, 1), (FEBRUARY, 2)]

    table.expose("months")
    assert collect_sorted_rows(spark.table("months")) == collect_sorted_rows(
        table.read()
    )
    table.replace(make_df(value=3))
    table.expose("months")
    assert (
        spark.table("months").isEmpty()
        and spark.table("months").dtypes == table.read().dtypes
    )


def test_view_is_refreshed_on_write_until_reassigned_to_another_table(spark, tmp_path):
    table, other_table = (
        Table(spark, str(tmp_path / name), partition_by="id") for name in "ab"
    )
    df = (
        spark.range(3)
        .withColumn("id", nullif("id", lit(0)))
        .withColumn("value", lit(1))
    )
    table.replace(df)
    table.expose("default.following")
    Table(spark, table.path, "id").replace_partitions(
        df.withColumn("value", lit(2)), [2]
    )
    assert collect_sorted_rows(spark.table("following")) == [(None, 1), (1, 1), (2, 2)]

    with patch.object(Table, "_point", side_effect=OSError), pytest.raises(OSError):
        table.replace(df)
    assert table.latest().version == 3 and table.unused_folders() == []

    other_table.replace(df.limit(0))
    other_table.expose("default.following")
    table.replace(df)
    assert spark.table("following").isEmpty() and len(table.unused_folders()) == 3


def test_appends_are_compacted_without_losing_or_duplicating_rows(spark, tmp_path):
    for i in range(18):
        commit = Table(spark, str(tmp_path)).append(spark.range(i, i + 1, 1, 1))
        assert commit.version == i + 1 and len(commit.folders) <= 8
    assert len(commit.folders) == 4
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [
        (i,) for i in range(18)
    ]


def test_finds_latest_commit_with_few_existence_checks(spark, tmp_path):
    for version in range(1, 3001):
        (tmp_path / f"{version:08d}.json").write_text(f'{{"version": {version}}}')
    with patch.object(
        Location, "exists", autospec=True, side_effect=Location.exists
    ) as exists_spy:
        assert CommitLog(spark, str(tmp_path)).read() == {"version": 3000}
    assert exists_spy.call_count < 25


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    skewed_df = session.range(0, 200_000, numPartitions=8).withColumn(
        "part", least("id", lit(1))
    )
    Table(session, str(tmp_path), partition_by="part").replace(skewed_df)
    small_part_file_count, large_part_file_count = (
        len(list(tmp_path.rglob(f"part={n}/*.parquet"))) for n in (0, 1)
    )
    assert small_part_file_count == 1 and large_part_file_count > 3


def test_keyed_table_inserts_updates_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    steps = [
        ([("a", 1), ("b", 1), (None, 1)], [(None, 1), ("a", 1), ("b", 1)]),
        ([("a", 2), ("b", None)], [(None, 1), ("a", 2)]),
        ([(None, 3), ("c", -1)], [(None, 3), ("a", 2)]),
        ([("b", 4)], [(None, 3), ("a", 2), ("b", 4)]),
    ]
    for step, (changes, expected) in enumerate(steps):
        changes_df = spark.createDataFrame(changes, "key string, value int")
        table.upsert(changes_df, {"step": step}, keep=col("value") > 0)
        assert (collect_sorted_rows(table.read()), table.note()) == (
            expected,
            {"step": step},
        )
    assert len(Table(spark, str(tmp_path)).folders()) == 2


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_materialized_context_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = materialize(spark.range(1))
    paths_before = set(checkpoint_dir.iterdir())
    with materialized(spark.range(3)) as df:
        assert df.count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before and retained_df.count() == 1


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
