"""Small synthetic impression tables for tests, covering edge cases that can occur in real logs."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daymark.layout import (
    CATEGORICAL_COLUMNS,
    COUNTS,
    FOLD_SCORES_SCHEMA,
    INGESTED_SCHEMA,
    LABELLED_SCHEMA,
    HIGH_CARDINALITY_COLUMNS,
    NUMERIC_COLUMNS,
    RUN_SCORES_SCHEMA,
    UNLABELLED_SCHEMA,
    WEEKDAY_CYCLE,
)

# The gaps leave some days with no previous-day data, and day 56 with no data in the preceding week.
DAYS = (46, 47, 48, 56, 57, 59, 60, 63, 64, 65, 66)
HOT_KEY = 7


def make_impression(
    rng: random.Random, row_id: int, day: int, shard: str = "000000000000"
) -> dict:
    """Generate a row whose install label correlates with ``f_5`` and whose click label correlates with ``f_8``.

    Two columns drift: ``f_9`` cycles with the weekday, and ``f_59`` shifts upward on day 66.
    """
    row = {
        "f_0": row_id,
        "f_1": day,
        **{name: rng.randrange(4) for name in CATEGORICAL_COLUMNS},
    }
    row |= {
        name: HOT_KEY if rng.random() < 0.4 else rng.randrange(-3, day - 30)
        for name in HIGH_CARDINALITY_COLUMNS
    }
    row |= {name: rng.choice([0, 0, 1, 2, 2.5, 3.5, 40]) * 0.25 for name in COUNTS}
    row |= {
        "f_9": WEEKDAY_CYCLE[(day + rng.randrange(3)) % 7],
        "f_10": 2**62 + rng.randrange(3),
        "f_11": rng.choice([-128, 127]),
        "f_12": rng.choice([0, 128]),
        "f_14": rng.choice([1, 32_767 if day < 67 else 32_768]),
        "f_43": rng.choice([1.5, round(rng.uniform(0, day), 1)]),
        "f_44": 3.0,
        "f_46": rng.choice([-0.0, 0.0, 0.5]),
        "f_57": rng.choice([-1.0, 0.0, 2.0]),
        "f_58": rng.choice([-2.0, 0.5, 1e39]),
        "f_59": rng.random() + (day >= 66),
        "f_65": rng.choice([-2.0, 2.0, 5.0]),
    }
    row |= {
        "is_clicked": int(rng.random() < 0.05 + 0.25 * row["f_8"]),
        "is_installed": int(rng.random() < 0.03 + 0.25 * row["f_5"]),
        "file_name": shard,
    }
    all_null = rng.random() < 0.01
    row |= {
        name: None
        for name in (*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)
        if all_null or rng.random() < 0.04
    }
    recoded = {None: 9, 0: None}.get(row["f_23"], row["f_23"])
    return row | {
        "f_7": 1,
        "f_24": row["f_23"],
        "f_25": recoded,
        "f_41": None,
        "f_45": None,
    }


def make_impressions(
    num_rows: int, days: Sequence[int] = DAYS, seed: int = 1, first_id: int = 0
) -> list[dict]:
    """Generate impressions in random order, with IDs that are independent of the day."""
    rng = random.Random(seed)
    ids = rng.sample(range(first_id, first_id + 10 * num_rows), num_rows)
    return [make_impression(rng, 2**33 + row_id, rng.choice(days)) for row_id in ids]


def make_unlabelled_impressions(num_rows: int, seed: int = 2) -> list[dict]:
    return make_impressions(num_rows, [67], seed, first_id=10**7)


def late(
    labelled_rows: Sequence[dict], days: Sequence[int] = (60, 61, 65, 66), seed: int = 3
) -> list[dict]:
    """Generate three shards of late-arriving data with inserts, updates, unchanged rows and exact duplicates."""
    rng = random.Random(seed)
    existing_rows = [row for row in labelled_rows if row["f_1"] in days]
    ids = [row["f_0"] for row in existing_rows[:20]] + list(range(20))
    rows = [row | {"file_name": "000000000001"} for row in existing_rows[20:25]]
    for shard in ("000000000001", "000000000002", "000000000010"):
        rows += [
            make_impression(rng, row_id, rng.choice(days), shard)
            for row_id in rng.sample(ids, 25)
        ]
    return rng.sample(rows + rows[::7], len(rows + rows[::7]))


def line(row: Mapping, schema: StructType = LABELLED_SCHEMA, **fields: str) -> str:
    """Serialize a row as a tab-separated shard line, overriding columns with the raw text in ``fields``."""
    return "\t".join(
        fields.get(name, "" if row[name] is None else repr(row[name]))
        for name in schema.names
    )


def make_header(schema: StructType = LABELLED_SCHEMA) -> str:
    return "\t".join(schema.names)


def make_corrupted_lines() -> dict[str, str | None]:
    """Map deliberately corrupted training lines to their expected rejection reason, or None if still valid."""
    row = make_impressions(1)[0]
    invalid_numbers = [
        *(
            ("f_2", text)
            for text in (
                "1.0",
                " 1",
                "+1",
                "--1",
                "١",
                "9223372036854775808",
                '"1"',
                "nan",
                "1\r",
            )
        ),
        *(
            ("f_42", text)
            for text in (
                "1e999",
                "Infinity",
                "1,5",
                "1.5 ",
                "1.5d",
                "0x1p3",
                ".",
                "1e",
                "9" * 400,
                "ü",
            )
        ),
        ("f_1", "2147483648"),
        ("is_clicked", "1.0"),
    ]
    valid_edge_cases = [
        ("f_2", "-9223372036854775808"),
        ("f_2", "0" * 30 + "7"),
        ("f_2", "NaN"),
        ("is_installed", "01"),
    ]
    valid_edge_cases += [
        ("f_42", text) for text in ("NaN", "1e-5", "-2.5E+3", ".5", "5.")
    ]
    return {
        line(row)[:40]: "field_count",
        line(row) + "\t": "field_count",
        line(row) * 300: "field_count",
        line(row, UNLABELLED_SCHEMA): "field_count",
        " ": "field_count",
        **{line(row, **{name: text}): "bad_number" for name, text in invalid_numbers},
        line(row, f_0="", f_3="x"): "bad_number",
        line(row, f_0=""): "missing_key",
        line(row, f_1="NaN", is_clicked="2"): "missing_key",
        line(row, is_clicked="2"): "bad_label",
        line(row, is_installed=""): "bad_label",
        **{line(row, **{name: text}): None for name, text in valid_edge_cases},
    }


def delivery(
    labelled_rows: Sequence[dict], test_rows: Sequence[dict]
) -> dict[str, list[str]]:
    """Return a delivery's lines by file path: the given rows plus malformed lines and unexpected files."""
    train_lines = [line(row) for row in labelled_rows]
    shard_size = len(labelled_rows) // 3
    test_lines = [line(row, UNLABELLED_SCHEMA) for row in test_rows]
    return {
        "train/000000000000.csv": [
            make_header(),
            *train_lines[:shard_size],
            "",
            make_header(),
            *make_corrupted_lines(),
        ],
        "train/000000000001.csv": [
            f"{text}\r"
            for text in [
                make_header(),
                *train_lines[shard_size : 2 * shard_size],
                "",
                train_lines[0],
            ]
        ],
        "train/part 2+%41.old.csv": [make_header(), *train_lines[2 * shard_size :]],
        "train/000000000003.csv": [make_header()],
        "train/000000000004.csv.tmp": [make_header(), train_lines[1]],
        "train/000000000005.CSV": [make_header(), train_lines[1]],
        "Train/000000000006.csv": [make_header(), train_lines[1]],
        "train/old/000000000007.csv": [make_header(), train_lines[1]],
        "test/000000000000.csv": [
            make_header(UNLABELLED_SCHEMA),
            *test_lines,
            test_lines[0],
            train_lines[2],
        ],
    }


def write_delivery(output_dir: Path, lines_by_path: Mapping[str, Sequence[str]]) -> str:
    for path, lines in lines_by_path.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes("".join(f"{text}\n" for text in lines).encode())
    return str(output_dir)


def make_run_scores(labelled_rows: Sequence[dict], seed: int = 4) -> list[dict]:
    """Generate runs with continuous, discrete, single-class and all-null scores, plus duplicates and unknown IDs."""
    rng = random.Random(seed)
    rows = [{"row_id": -1, "run_name": "unknown", "fold": 0, "score": 0.5}]
    for row in labelled_rows:
        scores = {
            "fine": (rng.random() + row["is_installed"]) / 2 * rng.random(),
            "empty": None,
        }
        scores |= {"Fine": rng.choice([0.0, 0.5, 1.0, None])} if row["f_1"] < 60 else {}
        scores |= {"one class": 0.25} if row["is_installed"] else {}
        rows += [
            {
                "row_id": row["f_0"],
                "run_name": run,
                "fold": row["f_0"] % 3,
                "score": scores[run],
            }
            for run in scores
        ]
    return rows + rows[::9]


def create_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType = INGESTED_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    )


def write_parquet(
    path: Path, rows: Sequence[Mapping], schema: StructType | None = INGESTED_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema and to_arrow_schema(schema)), path
    )
    return str(path)


def write_tables(output_dir: Path, num_rows: int = 700) -> str:
    """Write all input tables for the built-in jobs as Parquet and return the directory path."""
    rng = random.Random(5)
    labelled_rows = make_impressions(num_rows)
    test_rows = make_unlabelled_impressions(60)
    labelled_rows.append(labelled_rows[0] | {"f_0": -5})
    test_rows.append(test_rows[0] | {"f_0": 2**63 - 1})
    fold_scores = [
        {"row_id": row_id, "fold": fold, "score": rng.choice([None, 0.5, rng.random()])}
        for row_id in [-1, *(row["f_0"] for row in test_rows[5:])]
        for fold in range(3)
    ]
    shard_lines = [
        {"shard_path": path, "line_no": line_no, "line_text": text}
        for path, lines in delivery(labelled_rows[:300], test_rows).items()
        for line_no, text in enumerate(lines, 1)
    ]
    events = [
        {
            "event_id": rng.randrange(250),
            "ts": rng.choice(
                [
                    None,
                    *[datetime(1969, 12, 20) + timedelta(hours=rng.randrange(600))]
                    * 20,
                ]
            ),
            "user_id": rng.choice([None, 1, 1, rng.randrange(40)]),
            "event_type": rng.choice(
                [None, "purchase", "Purchase", "purchase ", "view"]
            ),
        }
        for _ in range(300)
    ]
    write_parquet(output_dir / "impressions_train.parquet", labelled_rows)
    write_parquet(output_dir / "impressions_test.parquet", test_rows, UNLABELLED_SCHEMA)
    write_parquet(output_dir / "impressions_late.parquet", late(labelled_rows))
    write_parquet(
        output_dir / "valid_scores.parquet",
        make_run_scores(labelled_rows),
        RUN_SCORES_SCHEMA,
    )
    write_parquet(
        output_dir / "test_scores.parquet",
        fold_scores + fold_scores[::5],
        FOLD_SCORES_SCHEMA,
    )
    write_parquet(
        output_dir / "shard_lines.parquet",
        rng.sample(shard_lines, len(shard_lines)),
        None,
    )
    write_parquet(output_dir / "events.parquet", events + events[:10], None)
    return str(output_dir)
