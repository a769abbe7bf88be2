from unittest import mock

import duckdb
import pytest
from pyspark.sql.functions import col
from daymark.plans.features import save_splits
from daymark.queries.inputs import load_all_rows
from daymark.runtime import get_shared_dir
from daymark.sources.fingerprints import content_fingerprint
from daymark.sources.tables import Table
from tests.failures import crash_after_commit, crash_before_commit


@pytest.fixture
def table(spark, tmp_path):
    numbers_table = Table(spark, f"{tmp_path}/numbers")
    numbers_table.write(spark.range(6).withColumn("day", col("id") % 3), "day")
    return numbers_table


def ids(df):
    return sorted(row.id for row in df.collect())


def test_table_can_be_overwritten_from_its_own_data(table):
    assert ids(table.write(table.read().filter("id > 3"))) == [4, 5]
    assert table.write(table.read().filter("id > 9"), "day").dtypes == [
        ("id", "bigint"),
        ("day", "bigint"),
    ]
    assert ids(table.read()) == []


def test_uncommitted_write_preserves_previous_version(spark, table):
    with crash_before_commit("numbers"):
        table.write(spark.range(100))
    assert ids(Table(spark, table.path).read()) == list(range(6))
    assert spark.read.parquet(*table.superseded()).count() == 100


def read_ids_with_external_readers(spark, path):
    """Return the IDs at the path, asserting that the plain Spark and DuckDB Parquet readers all agree."""
    row_ids = ids(spark.read.parquet(path))
    assert ids(spark.read.option("recursiveFileLookup", True).parquet(path)) == row_ids
    assert sorted(duckdb.read_parquet(f"{path}/**/*.parquet").df()["id"]) == row_ids
    return row_ids


@pytest.mark.parametrize("part", [None, "day"])
def test_external_readers_see_only_current_version(spark, table, tmp_path, part):
    with crash_before_commit("numbers"):
        table.write(table.read().filter("id > 4"), part)
    assert read_ids_with_external_readers(spark, f"{tmp_path}/numbers") == list(
        range(6)
    )
    table.write(table.read().filter("id > 2"), part)
    assert read_ids_with_external_readers(spark, f"{tmp_path}/numbers") == [3, 4, 5]


@pytest.mark.parametrize(("renames", "found"), [(0, [0, 1, 2, 3, 4, 5]), (1, [4, 5])])
def test_overwrite_is_atomic_when_interrupted_between_renames(
    spark, table, renames, found
):
    with crash_after_commit("numbers", renames):
        table.write(table.read().filter("id > 3"))
    assert ids(Table(spark, table.path).read()) == found
    assert ids(table.write(table.read().filter("id > 4"))) == [5]


@pytest.mark.parametrize("renames", range(5))
def test_partition_overwrite_interrupted_between_renames_exposes_no_duplicates(
    spark, table, tmp_path, renames
):
    with crash_after_commit("numbers", renames):
        table.replace_parts(
            table.read([1, 2]).withColumn("day", 3 - col("day")), "day", old=[1, 2]
        )
    visible_ids = read_ids_with_external_readers(spark, f"{tmp_path}/numbers")
    assert len(visible_ids) == len(set(visible_ids))
    assert ids(Table(spark, table.path).read([1])) == [2, 5]
    assert read_ids_with_external_readers(spark, f"{tmp_path}/numbers") == list(
        range(6)
    )


def test_write_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).write(spark.range(1))
    assert (tmp_path / "notes.txt").exists()


def test_partition_overwrite_preserves_other_partitions_and_drops_empty_ones(table):
    untouched_dir = table.folders()["0"]
    table.replace_parts(table.read().filter("id = 4"), "day", old=[1, 2])
    assert (table.parts(), ids(table.read()), table.folders()["0"]) == (
        ["0", "1"],
        [0, 3, 4],
        untouched_dir,
    )
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_parts(table.read(), "day", old=[1])


def test_reading_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_fingerprint_depends_on_content_not_row_order(spark):
    df = spark.range(100)
    assert content_fingerprint(df) == content_fingerprint(df.repartition(7))
    assert content_fingerprint(df) != content_fingerprint(spark.range(1, 101))


def test_splits_are_saved_as_parquet_directories_and_overwritten_on_rerun(
    spark, odd_dir, tmp_path
):
    df = load_all_rows(spark, odd_dir)
    save_splits(df, str(tmp_path))
    split_dirs = save_splits(df.filter("f_1 > 47"), str(tmp_path)).folders()
    row_counts = {
        split: spark.read.parquet(path).count() for split, path in split_dirs.items()
    }
    assert row_counts == dict(df.filter("f_1 > 47").groupBy("split").count().collect())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_directory(master):
    mock_spark = mock.Mock(
        **{
            "sparkContext.master": master,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
    mock_spark.conf.get.return_value = "/shared"
    get_shared_dir(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("/shared")
