"""Reports on an archived delivery of raw shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daymark.layout import LABELLED_SCHEMA
from daymark.queries.inputs import load_delivery_lines
from daymark.runtime import new_scratch_path
from daymark.sources.shard_reports import infer_schema, build_load_report
from daymark.sources.shards import validate_lines, get_rejected_lines
from daymark.sources.tables import Table

_INTEGER_SQL = "(regexp_full_match(f, '-?[0-9]+') AND try_cast(f AS {0}) IS NOT NULL)"
_DECIMAL_SQL = (
    r"(regexp_full_match(f, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')"
    " AND isfinite(try_cast(f AS DOUBLE)) IS TRUE)"
)
_TYPED_FIELDS_SQL = ", ".join(
    f"try_cast(fields[{position}] AS {field.dataType.simpleString()}) AS {field.name}"
    for position, field in enumerate(LABELLED_SCHEMA, 1)
)

SHARD_LINES_SQL = rf"""
lines AS (
    SELECT shard_path, line_no, regexp_replace(line_text, '\r$', '') AS line, string_split(line, chr(9)) AS raw,
           [nullif(nullif(f, ''), 'NaN') FOR f IN raw] AS fields,
           nullif(regexp_extract(shard_path, '^(train|test)/[^/]*\.csv$', 1), '') AS source
    FROM shard_lines
),
judged AS (
    SELECT *, CASE
        WHEN source IS NULL OR line = '' OR raw[1] = 'f_0' THEN 'skipped'
        WHEN len(raw) <> CASE source WHEN 'train' THEN 82 ELSE 80 END THEN 'field_count'
        WHEN list_contains([{_INTEGER_SQL.format("BIGINT")} FOR f IN fields[1:42] IF f IS NOT NULL], false)
          OR list_contains([{_INTEGER_SQL.format("INT")} FOR f IN fields[2:2] || fields[81:82] IF f IS NOT NULL], false)
          OR list_contains([{_DECIMAL_SQL} FOR f IN fields[43:80] IF f IS NOT NULL], false) THEN 'bad_number'
        WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'missing_key'
        WHEN list_contains([coalesce(try_cast(f AS INT) IN (0, 1), false) FOR f IN fields[81:82]], false)
            THEN 'bad_label'
        ELSE 'accepted' END AS verdict
    FROM lines
),
accepted AS (
    SELECT source, shard_path, split_part(split_part(shard_path, '/', 2), '.', 1) AS file_name,
           {_TYPED_FIELDS_SQL}
    FROM judged WHERE verdict = 'accepted'
)"""


def shard_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejected shard lines and their rejection reasons to a quarantine table, and return that table."""
    rejected_df = get_rejected_lines(
        validate_lines(load_delivery_lines(spark, data_dir))
    )
    return Table(spark, output or new_scratch_path(spark, "quarantine")).write(
        rejected_df
    )


SHARD_QUARANTINE_SQL = f"""
WITH {SHARD_LINES_SQL}
SELECT shard_path, line AS line_text, len(raw)::INT AS n_fields, verdict AS reason
FROM judged WHERE verdict NOT IN ('skipped', 'accepted')
"""


def shard_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted, skipped and rejected line counts, duplicate IDs and the day range for each delivered file."""
    return build_load_report(load_delivery_lines(spark, data_dir))


SHARD_LOAD_REPORT_SQL = f"""
WITH {SHARD_LINES_SQL}
SELECT shard_path, source IS NOT NULL AS is_shard, count(*) AS n_lines,
       count(*) FILTER (verdict = 'skipped') AS n_skipped,
       count(*) FILTER (verdict NOT IN ('skipped', 'accepted')) AS n_rejected,
       count(*) FILTER (verdict = 'accepted') AS n_accepted,
       (SELECT count(*) FROM accepted a WHERE a.shard_path = j.shard_path
           AND (SELECT count(*) FROM accepted b WHERE b.source = a.source AND b.f_0 = a.f_0) > 1) AS n_repeated_ids,
       (SELECT min(f_1) FROM accepted a WHERE a.shard_path = j.shard_path) AS first_day,
       (SELECT max(f_1) FROM accepted a WHERE a.shard_path = j.shard_path) AS last_day
FROM judged j
GROUP BY shard_path, source
"""


def infer_shard_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from all shard lines, with counts of missing, integer, decimal and non-numeric values."""
    lines_df = load_delivery_lines(spark, data_dir)
    return infer_schema(lines_df, headers=lines_df.filter(col("line_no") == 1))


INFER_SHARD_SCHEMA_SQL = f"""
WITH {SHARD_LINES_SQL},
cells AS (
    SELECT d.source, unnest(h.raw) AS column_name, unnest(d.fields) AS f
    FROM lines d JOIN lines h ON h.shard_path = d.shard_path AND h.line_no = 1
    WHERE d.source IS NOT NULL AND len(d.raw) = len(h.raw) AND d.line <> h.line
)
SELECT source, column_name,
       count(*) FILTER (f IS NULL) AS n_missing,
       count(*) FILTER ({_INTEGER_SQL.format("BIGINT")}) AS n_integer,
       count(*) FILTER ({_DECIMAL_SQL}) - n_integer AS n_decimal,
       count(*) - n_missing - n_integer - n_decimal AS n_other,
       CASE WHEN n_other > 0 THEN 'string' WHEN n_decimal > 0 OR n_integer = 0 THEN 'double' ELSE 'bigint'
       END AS inferred_type
FROM cells
GROUP BY source, column_name
"""
