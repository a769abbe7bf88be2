"""Streaming recovery tests: crash each query mid-batch, restart it, and force it to replay a batch it already wrote."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from daymark.layout import INGESTED_SCHEMA, HIGH_CARDINALITY_COLUMNS, MAIN_CROSSES
from daymark.plans.ingest import IngestedTables, ingest_delivery
from daymark.sources.impressions import stream_parquet
from daymark.sources.tables import Table
from daymark.streaming import registers
from daymark.streaming.ingest import start_ingest
from daymark.streaming.sinks import SummaryTable
from tests import made_up
from tests.comparison import assert_same_rows
from tests.failures import crash_after_commit, crash_before_commit

LABELLED_ROWS = made_up.make_impressions(200)


def create_input_stream(spark, base_dir, rows, schema=INGESTED_SCHEMA):
    """Write the rows to three Parquet files and return a stream that reads one file per micro-batch."""
    for batch_id in range(3):
        made_up.write_parquet(
            base_dir / "landing" / f"{batch_id}.parquet", rows[batch_id::3], schema
        )
    return stream_parquet(spark, f"{base_dir}/landing", schema, files_per_batch=1)


def run_with_crashes(start_query, table="out"):
    with crash_before_commit(table, skip=1):
        start_query().awaitTermination()
    with crash_after_commit(table):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_streaming_ingest_matches_batch_ingest(spark, tmp_path):
    contents = made_up.delivery(LABELLED_ROWS, made_up.make_unlabelled_impressions(10))
    delivery = made_up.write_delivery(
        tmp_path / "in",
        {name: contents[name] for name in contents if "test/" not in name},
    )
    run_with_crashes(
        lambda: start_ingest(spark, delivery, f"{tmp_path}/out", files_per_batch=2),
        "out/test",
    )
    made_up.write_delivery(tmp_path / "in", contents)
    start_ingest(spark, delivery, f"{tmp_path}/out").awaitTermination()
    batch_tables = ingest_delivery(spark, delivery, f"{tmp_path}/all")
    for stream_table, batch_table in zip(
        IngestedTables.at(spark, f"{tmp_path}/out"), batch_tables
    ):
        assert_same_rows(stream_table.read().collect(), batch_table.read().collect())


def test_latest_version_is_kept_regardless_of_arrival_order(spark, tmp_path):
    late_rows = made_up.late(LABELLED_ROWS)
    stream_df = create_input_stream(spark, tmp_path, late_rows)
    run_with_crashes(lambda: registers.start_latest_rows(stream_df, f"{tmp_path}/out"))
    latest_by_id = {
        row["f_0"]: row for row in sorted(late_rows, key=lambda row: row["file_name"])
    }
    version_counts = Counter(
        row_id for row_id, _ in {(row["f_0"], row["file_name"]) for row in late_rows}
    )
    expected = [
        [*(row[name] for name in INGESTED_SCHEMA.names), version_counts[row_id]]
        for row_id, row in latest_by_id.items()
    ]
    assert_same_rows(
        registers.read_latest_rows(spark, f"{tmp_path}/out").collect(), expected
    )


def test_weekly_counts_cover_preceding_seven_days(spark, tmp_path):
    stream_df = create_input_stream(spark, tmp_path, LABELLED_ROWS)
    run_with_crashes(
        lambda: registers.start_weekly_counts(stream_df, f"{tmp_path}/out")
    )
    windowed_rows = [
        (row, row["f_1"] + offset) for row in LABELLED_ROWS for offset in range(1, 8)
    ]
    totals = Counter(day for _, day in windowed_rows)
    counts = Counter(
        (name, row[name], day)
        for row, day in windowed_rows
        for name in HIGH_CARDINALITY_COLUMNS
    )
    expected = [(*key, n, n / totals[key[2]]) for key, n in counts.items()]
    assert_same_rows(
        registers.read_weekly_counts(spark, f"{tmp_path}/out").collect(), expected
    )


def test_pair_stats_handle_out_of_order_rows(spark, tmp_path):
    stream_df = create_input_stream(spark, tmp_path, LABELLED_ROWS)
    run_with_crashes(lambda: registers.start_pair_stats(stream_df, f"{tmp_path}/out"))
    events_by_pair = defaultdict(list)
    for row in LABELLED_ROWS:
        for cross, (a, b) in MAIN_CROSSES.items():
            events_by_pair[cross, row[a], row[b]].append((row["f_1"], row["f_0"]))
    expected = [
        (*pair, *min(events), max(events)[0], len(events))
        for pair, events in events_by_pair.items()
    ]
    assert_same_rows(
        registers.read_pair_stats(spark, f"{tmp_path}/out").collect(), expected
    )


def test_summary_table_is_updated_and_compacted_after_each_batch(spark, tmp_path):
    summary = SummaryTable(
        spark, str(tmp_path), lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    for batch_id in range(7):
        summary.add(spark.range(1).withColumn("n", lit(1).cast("bigint")), batch_id)
        assert summary.read().collect() == [(0, batch_id + 1)]
        assert len(summary.table.parts()) == (batch_id + 1).bit_count()
