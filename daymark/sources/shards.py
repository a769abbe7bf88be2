"""Read and validate raw deliveries: tab-separated shards with headers, in ``train`` and ``test`` folders.

Shards are read as text and validated line by line before parsing. Spark's CSV reader alone would accept
padded numbers and infinities, and could not report why a line is invalid.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    col,
    concat,
    explode,
    from_csv,
    get,
    left,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    repeat,
    replace,
    split,
    substring_index,
    transform,
    trim,
    url_decode,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from daymark.layout import (
    DAY,
    ID,
    LABELLED_SCHEMA,
    LABELS,
    SHARD,
    TEST,
    TRAIN,
    UNLABELLED_SCHEMA,
)
from daymark.sources import files

PATH = "shard_path"
LINE = "line_text"
SOURCE = "source"
STATUS = "status"
REASON = "reason"
SKIPPED = "skipped"
REJECTED = "rejected"
ACCEPTED = "accepted"

SHARD_PATTERN = "*.csv"
SCHEMAS = {TRAIN: LABELLED_SCHEMA, TEST: UNLABELLED_SCHEMA}
QUARANTINE_COLUMNS = (PATH, LINE, "n_fields", REASON)

# Split on line feeds only, so that a mid-line carriage return is reported as malformed data.
TEXT_OPTIONS = {"lineSep": "\n"}
TEXT_SCHEMA = f"{LINE} string"

_MISSING_VALUES = ("", "NaN")
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?\z"
# Numbers too short to overflow their type.
_SHORT_NUMBER_PATTERNS = {
    "int": "-?[0-9]{1,9}+",
    "bigint": "-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,99}+(?:\.[0-9]*+)?+",
}


class HeaderError(ValueError):
    """Raised when a file's header does not match the expected schema."""


class HiddenShardError(ValueError):
    """Raised when a shard's name would make Spark skip it as a hidden file."""


def list_shard_folders(spark: SparkSession, delivery: str) -> list[str]:
    """Return the existing ``train`` and ``test`` folders. Raise if the delivery is missing or has hidden shards."""
    folders = [
        folder
        for source in SCHEMAS
        if files.exists(spark, folder := f"{delivery.rstrip('/')}/{source}")
    ]
    if not folders and not files.exists(spark, delivery):
        raise FileNotFoundError(delivery)
    require_visible_shards(spark, folders)
    return folders


def require_visible_shards(spark: SparkSession, folders: Iterable[str]) -> None:
    """Raise if a shard name starts with ``_`` or ``.``, because Spark's readers silently skip such files."""
    if hidden_paths := [
        path
        for folder in folders
        for path in files.glob_paths(spark, f"{folder}/[_.]{SHARD_PATTERN}")
    ]:
        raise HiddenShardError(
            f"Rename these shards so that they start with neither _ nor a dot: {', '.join(hidden_paths)}"
        )


def read_shard_lines(spark: SparkSession, delivery: str) -> DataFrame:
    """Read a delivery's shards as ``shard_path`` and ``line_text`` columns. Non-shard files are never opened."""
    return with_shard_path(
        _read_text(spark, list_shard_folders(spark, delivery), SHARD_PATTERN)
    )


def read_shard_headers(spark: SparkSession, delivery: str) -> DataFrame:
    """Read the first line of each shard in a delivery, with the same schema as ``read_shard_lines``."""
    return _get_first_lines(
        _read_text(spark, list_shard_folders(spark, delivery), SHARD_PATTERN)
    )


def read_unlabelled_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid rows of an unlabelled text file, glob or shard folder. Raise on a header mismatch."""
    require_visible_shards(spark, [path])
    text_df = _read_text(
        spark, [path], SHARD_PATTERN if files.is_folder(spark, path) else "*"
    )
    leading_fields = F.slice(split_fields(col(LINE)), 1, len(UNLABELLED_SCHEMA))
    header_names = transform(leading_fields, lambda name: lower(trim(name)))
    expected_names = lit(UNLABELLED_SCHEMA.names)
    if (
        invalid_header := _get_first_lines(text_df)
        .filter(
            arrays_overlap(header_names, expected_names)
            & (header_names != expected_names)
        )
        .head()
    ):
        missing_columns = [
            name
            for name in UNLABELLED_SCHEMA.names
            if name not in invalid_header[LINE].split()
        ]
        raise HeaderError(
            f"{invalid_header[PATH]} does not list the declared columns in order; missing: {missing_columns}"
        )
    validated_df = _add_validation_status(text_df.select(LINE, lit(TEST).alias(SOURCE)))
    return parse_accepted(
        validated_df.filter(col(STATUS) == ACCEPTED), schema=UNLABELLED_SCHEMA
    )


def with_shard_path(text_df: DataFrame) -> DataFrame:
    """Tag the lines of a batch or streaming text source with their folder and file name."""
    return text_df.select(source_path().alias(PATH), LINE)


def source_path() -> Column:
    """Return the decoded folder and name of each row's input file. Spark reports paths URI-encoded."""
    encoded_path = substring_index("_metadata.file_path", "/", -2)
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def file_stem(path: Column) -> Column:
    """Return the file name up to its first dot."""
    return substring_index(substring_index(path, "/", -1), ".", 1)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Validate each line, adding ``source``, ``file_name``, ``n_fields``, ``status`` and a rejection ``reason``.

    Empty lines, headers and lines from non-shard files are skipped. The reason is the first check that fails, in
    this order: ``field_count``, ``bad_number``, ``missing_key``, ``bad_label``.
    """
    path = col(PATH)
    return _add_validation_status(
        lines_df.select(
            PATH, LINE, shard_source(path).alias(SOURCE), file_stem(path).alias(SHARD)
        )
    )


def parse_accepted(
    validated_df: DataFrame,
    extra_columns: Sequence[Column | str] = (),
    schema: StructType = LABELLED_SCHEMA,
) -> DataFrame:
    """Parse validated lines into typed columns (null unless accepted), followed by ``extra_columns``."""
    padding = repeat(lit("\t"), len(schema) - col("n_fields"))
    padded_line = when(col(STATUS) == ACCEPTED, concat(LINE, padding))
    record = from_csv(
        padded_line, schema.simpleString(), {"sep": "\t", "nullValue": "NaN"}
    )
    return validated_df.withColumn("_record", record).select(
        "_record.*", *extra_columns
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines to quarantine, with their file path, field count and rejection reason."""
    return validated_df.filter(col(STATUS) == REJECTED).select(*QUARANTINE_COLUMNS)


def shard_source(path: Column) -> Column:
    """Extract ``train`` or ``test`` from a shard path, or null for any other file."""
    return nullif(regexp_extract(path, rf"\A({TRAIN}|{TEST})/[^/]*\.csv\z", 1), lit(""))


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    return split(strip_carriage_return(line), "\t")


def is_missing(field: Column) -> Column:
    return field.isin(*_MISSING_VALUES)


def is_integer(field: Column, data_type: str = "bigint") -> Column:
    """Check that the field is ASCII digits with an optional minus sign and fits in ``data_type``."""
    return field.rlike(_INTEGER_PATTERN) & field.try_cast(data_type).isNotNull()


def is_decimal(field: Column) -> Column:
    """Check that the field is a finite number in decimal or scientific notation."""
    return field.rlike(_DECIMAL_PATTERN) & (
        F.abs(field.try_cast("double")) < float("inf")
    )


def _read_text(
    spark: SparkSession, paths: Sequence[str], pattern: str = "*"
) -> DataFrame:
    return (
        spark.read.schema(TEXT_SCHEMA)
        .options(**TEXT_OPTIONS, pathGlobFilter=pattern)
        .text(list(paths))
    )


def _get_first_lines(text_df: DataFrame) -> DataFrame:
    """Return each file's first line. Blocks are read sequentially, so it has the lowest row ID in the first block."""
    first_blocks_df = with_shard_path(
        text_df.filter(col("_metadata.file_block_start") == 0)
    )
    numbered_df = first_blocks_df.withColumn("_position", monotonically_increasing_id())
    return numbered_df.groupBy(PATH).agg(min_by(LINE, "_position").alias(LINE))


def _add_validation_status(lines_df: DataFrame) -> DataFrame:
    line, source = col(LINE), col(SOURCE)
    trimmed_df = lines_df.withColumn(LINE, strip_carriage_return(line))
    tab_count = octet_length(line) - octet_length(replace(line, lit("\t")))
    counted_df = trimmed_df.withColumn("n_fields", tab_count + 1)

    status = when(
        source.isNull() | line.isin("", ID) | line.startswith(f"{ID}\t"), SKIPPED
    )
    for source_name, schema in SCHEMAS.items():
        status = status.when(source == source_name, _classify_line(line, schema))
    # Use explode so the status is evaluated once; Spark would inline a plain column into every downstream filter.
    classified_df = counted_df.select("*", explode(array(status)).alias(STATUS))
    passed = col(STATUS).isin(SKIPPED, ACCEPTED)
    return classified_df.withColumns(
        {
            REASON: when(~passed, col(STATUS)),
            STATUS: when(passed, col(STATUS)).otherwise(REJECTED),
        }
    )


def _classify_line(line: Column, schema: StructType) -> Column:
    """Return ``accepted`` or a rejection reason. Only lines that miss the fast-path regex are checked per field."""
    fields = split(line, "\t")
    data_types = [column.dataType.simpleString() for column in schema]

    def matches_type(field: Column, data_type: Column) -> Column:
        is_valid_integer = when(data_type == "int", is_integer(field, "int")).otherwise(
            is_integer(field)
        )
        return is_missing(field) | when(
            data_type == "double", is_decimal(field)
        ).otherwise(is_valid_integer)

    def get_field(name: str) -> Column:
        return get(fields, schema.names.index(name))

    status = (
        when(col("n_fields") != len(schema), "field_count")
        .when(line.rlike(_build_fast_path_pattern(schema)), ACCEPTED)
        .when(
            array_contains(
                zip_with(fields, split(lit(" ".join(data_types)), " "), matches_type),
                False,
            ),
            "bad_number",
        )
        .when(is_missing(get_field(ID)) | is_missing(get_field(DAY)), "missing_key")
    )
    for label in (name for name in LABELS if name in schema.names):
        status = status.when(
            is_missing(get_field(label)) | ~get_field(label).try_cast("int").isin(0, 1),
            "bad_label",
        )
    return status.otherwise(ACCEPTED)


def _build_fast_path_pattern(schema: StructType) -> str:
    """Build a regex that matches only valid lines: short plain numbers, with ID, day and 0/1 labels present."""

    def build_field_pattern(name: str, data_type: str) -> str:
        if name in LABELS:
            return "[01]"
        return (
            _SHORT_NUMBER_PATTERNS[data_type]
            if name in (ID, DAY)
            else f"(?:{_SHORT_NUMBER_PATTERNS[data_type]}|NaN)?+"
        )

    first_pattern, *other_patterns = (
        build_field_pattern(column.name, column.dataType.simpleString())
        for column in schema
    )
    repeated_patterns = (
        rf"(?:\t{pattern}){{{len(list(group))}}}+"
        for pattern, group in groupby(other_patterns)
    )
    return rf"\A{first_pattern}{''.join(repeated_patterns)}\z"
