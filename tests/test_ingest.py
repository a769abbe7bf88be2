import pytest

from daymark.layout import LABELLED_SCHEMA, UNLABELLED_SCHEMA
from daymark.plans.ingest import ingest_delivery
from daymark.queries.delivery import INFER_SHARD_SCHEMA_SQL
from daymark.sources.delimited import read_tsv
from daymark.sources.impressions import SchemaError, read_unlabelled
from daymark.sources.shard_reports import infer_schema
from daymark.sources.shards import (
    HeaderError,
    HiddenShardError,
    read_shard_headers,
    read_shard_lines,
)
from daymark.streaming.ingest import start_ingest
from tests import made_up
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.failures import crash_before_commit

LABELLED = made_up.make_impressions(30, first_id=100)
TEST = made_up.make_unlabelled_impressions(10)
DELIVERY_FILES = made_up.delivery(LABELLED, TEST)


@pytest.fixture
def delivery(tmp_path):
    return made_up.write_delivery(tmp_path / "delivery", DELIVERY_FILES)


def values(rows, schema):
    return [[row[name] for name in schema.names] for row in rows]


def test_rows_round_trip_through_text_shards(spark, delivery, tmp_path):
    tables = ingest_delivery(spark, delivery, f"{tmp_path}/out")
    train_df = tables.train.read().filter(f"f_0 >= {2**33 + 100}")
    assert_same_rows(
        train_df.drop("file_name").collect(),
        values([*LABELLED, LABELLED[0]], LABELLED_SCHEMA),
    )
    assert {row.file_name for row in train_df.collect()} == {
        "000000000000",
        "000000000001",
        "part 2+%41",
    }
    assert_same_rows(
        tables.test.read().drop("file_name").collect(),
        values([*TEST, TEST[0]], UNLABELLED_SCHEMA),
    )


def test_malformed_lines_are_quarantined_with_raw_text_and_reason(
    spark, delivery, tmp_path
):
    quarantine_df = ingest_delivery(
        spark, delivery, f"{tmp_path}/out"
    ).quarantine.read()
    actual = (
        quarantine_df.filter("shard_path LIKE 'train/%'")
        .select("line_text", "reason")
        .collect()
    )
    assert_same_rows(
        actual,
        [
            (text, reason)
            for text, reason in made_up.make_corrupted_lines().items()
            if reason
        ],
    )


def test_ingest_recovers_from_crash_and_reloads_only_when_files_are_added(
    spark, delivery, tmp_path
):
    output_dir = f"{tmp_path}/out"
    with crash_before_commit("out/test"):
        ingest_delivery(spark, delivery, output_dir)
    tables = ingest_delivery(spark, delivery, output_dir)
    version = tables.train.version
    row_count = tables.train.read().count()
    assert tables.test.read().count() == len(TEST) + 1
    assert ingest_delivery(spark, delivery, output_dir).train.version == version

    made_up.write_delivery(
        tmp_path / "delivery",
        {"train/9.csv": [made_up.make_header(), made_up.line(LABELLED[0])]},
    )
    assert (
        ingest_delivery(spark, delivery, output_dir).train.read().count()
        == row_count + 1
    )
    assert spark.read.parquet(f"{output_dir}/train").count() == row_count + 1


def test_delivery_without_test_shards_produces_empty_test_table(spark, tmp_path):
    delivery = made_up.write_delivery(
        tmp_path / "in",
        {"train/0.csv": [made_up.make_header(), made_up.line(LABELLED[0])]},
    )
    assert [
        table.read().count()
        for table in ingest_delivery(spark, delivery, f"{tmp_path}/out")
    ] == [1, 0, 0]


@pytest.mark.parametrize("job", [ingest_delivery, start_ingest])
@pytest.mark.parametrize("name", ["train/_x.csv", "test/.x.csv"])
def test_hidden_shard_raises_error_with_file_name(spark, delivery, tmp_path, job, name):
    made_up.write_delivery(
        tmp_path / "delivery",
        {name: [made_up.make_header(), made_up.line(LABELLED[0])]},
    )
    with pytest.raises(HiddenShardError, match=name):
        job(spark, delivery, f"{tmp_path}/out")


def test_streaming_ingest_rejects_output_written_by_batch_job(
    spark, delivery, tmp_path
):
    row_count = ingest_delivery(spark, delivery, f"{tmp_path}/out").train.read().count()
    with pytest.raises(ValueError, match="batch job"):
        start_ingest(spark, delivery, f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out/train").count() == row_count


@pytest.mark.parametrize("inside", ["", "/train/tables", "/other/../test"])
def test_output_path_must_be_outside_shard_directories(spark, delivery, inside):
    with pytest.raises(ValueError, match="outside"):
        ingest_delivery(spark, delivery, delivery + inside)


def test_tsv_and_parquet_load_identical_rows(spark, tmp_path):
    lines = [
        made_up.make_header(UNLABELLED_SCHEMA),
        *(made_up.line(row, UNLABELLED_SCHEMA) for row in TEST),
    ]
    tsv_df = read_unlabelled(
        spark, made_up.write_delivery(tmp_path, {"day.tsv": lines}) + "/day.tsv"
    )
    parquet_df = read_unlabelled(
        spark, made_up.write_parquet(tmp_path / "day.parquet", TEST)
    )
    assert tsv_df.dtypes == parquet_df.dtypes
    assert_same_rows(tsv_df.collect(), parquet_df.collect())


def test_tsv_and_parquet_reads_fail_on_missing_column(spark, tmp_path):
    partial_schema = UNLABELLED_SCHEMA[:-1]
    with pytest.raises(SchemaError, match="f_79 is missing"):
        read_unlabelled(
            spark, made_up.write_parquet(tmp_path / "day.parquet", TEST, partial_schema)
        )
    made_up.write_delivery(
        tmp_path,
        {
            "day.tsv": [
                made_up.make_header(partial_schema),
                made_up.line(TEST[0], partial_schema),
            ]
        },
    )
    with pytest.raises(HeaderError, match="f_79"):
        read_unlabelled(spark, f"{tmp_path}/day.tsv")


def test_schema_inferred_from_files_matches_archive(spark, delivery, tmp_path):
    archive = [
        {"shard_path": path, "line_no": line_no, "line_text": text}
        for path, lines in DELIVERY_FILES.items()
        for line_no, text in enumerate(lines, 1)
    ]
    made_up.write_parquet(tmp_path / "shard_lines.parquet", archive, None)
    inferred_df = infer_schema(
        read_shard_lines(spark, delivery), read_shard_headers(spark, delivery)
    )
    assert_matches_sql(inferred_df, INFER_SHARD_SCHEMA_SQL, str(tmp_path))


def test_read_tsv_infers_arbitrary_schema(spark, tmp_path):
    contents = {
        "a.1.tsv": ["id\tx", "1\t0.5", "2\tNaN"],
        "b c.tsv": ["id\tx", "3\t"],
        "notes.txt": ["done"],
    }
    df = read_tsv(spark, made_up.write_delivery(tmp_path, contents), pattern="*.tsv")
    assert df.dtypes == [("id", "int"), ("x", "double"), ("file_name", "string")]
    assert_same_rows(df.collect(), [(1, 0.5, "a"), (2, None, "a"), (3, None, "b c")])
