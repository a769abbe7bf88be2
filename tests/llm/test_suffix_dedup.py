import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from daymark.llm.loser_tree import FrontCodedRun, merge_runs
from daymark.llm.queries import read_table
from daymark.llm.suffix_dedup import mark_repeats, remove_repeats
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    mutate_text,
    create_docs_df,
    generate_text,
    with_clashing_columns,
)


def compute_lcp_array(strings):
    return [len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)]


def assert_matches_brute_force(marked_df, docs, min_length):
    seen_hashes, expected = set(), {}
    for doc_id, text in sorted(
        {doc[:2] for doc in docs}, key=lambda doc: (doc[0] is None, doc[0])
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window_hash := hash(data[start : start + min_length])) in seen_hashes:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen_hashes.add(window_hash)
        kept_bytes = b"".join(
            data[slice(*gap.span())] for gap in re.finditer(b"\0+", duplicate_mask)
        )
        expected[doc_id, text] = (
            [run.span() for run in re.finditer(b"x+", duplicate_mask)],
            kept_bytes,
        )
    actual = marked_df.select("doc_id", "spans", "kept_bytes").collect()
    assert_same_rows(actual, [(doc[0], *expected[doc[:2]]) for doc in docs])


@given(
    st.lists(
        st.lists(st.text("\0ab", min_size=6, max_size=6).map(str.encode)).map(sorted),
        max_size=9,
    )
)
def test_loser_tree_merges_sorted_runs_and_computes_lcp(runs):
    encoded_runs = []
    for run in runs:
        lcp = np.array(compute_lcp_array(run), int)
        encoded_runs.append(
            FrontCodedRun(
                lcp,
                6 - lcp,
                b"".join(string[prefix_len:] for string, prefix_len in zip(run, lcp)),
            )
        )
    strings = [string for run in runs for string in run]
    order, lcp = merge_runs(encoded_runs, 6)
    assert sorted(order) == list(range(len(strings)))
    assert [strings[i] for i in order] == sorted(strings)
    assert lcp.tolist() == compute_lcp_array(sorted(strings))


@pytest.mark.parametrize(
    ("length", "segment_bytes", "crowded"),
    [(8, 50, 1000), (13, 1 << 18, 1), (30, 37, 3), (100, 64, 1000)],
)
def test_marks_overlapping_repeats_with_small_alphabet(
    spark, length, segment_bytes, crowded
):
    rng, texts = random.Random(length), ["\0" * 150]
    for _ in range(60):
        substrings = (
            rng.choice(texts)[rng.randrange(90) :][: rng.randrange(2 * length)]
            for _ in range(4)
        )
        texts.append(
            "".join(
                substring + "".join(rng.choices("ab\0", k=rng.randrange(40)))
                for substring in substrings
            )
        )
    docs = [
        Doc(doc_id, text)
        for doc_id, text in zip(rng.sample(range(-99, 99), len(texts)), texts)
    ]
    assert_matches_brute_force(
        mark_repeats(create_docs_df(spark, docs), length, segment_bytes, crowded),
        docs,
        length,
    )


def test_marks_frequent_passage_in_skewed_corpus(spark, no_broadcast):
    passages = {
        doc_id: mutate_text(generate_text(0, 60), doc_id, doc_id % 2)
        for doc_id in range(3, 300, 3)
    }
    docs = [
        Doc(doc_id, f"{generate_text(doc_id, 9)} {passages.get(doc_id, '')} end")
        for doc_id in range(1, 300)
    ]
    assert_matches_brute_force(
        mark_repeats(create_docs_df(spark, docs), crowded=20), docs, 100
    )


def test_handles_edge_case_documents(odd_docs):
    assert_matches_brute_force(mark_repeats(odd_docs), EDGE_CASE_DOCS, 100)


def test_matches_brute_force_on_sample_corpus(spark, small_dir):
    docs_df = read_table(spark, small_dir, "documents")
    assert_matches_brute_force(mark_repeats(docs_df), docs_df.collect(), 100)


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    passage = "-".join(map(str, range(50)))
    docs = [
        Doc(1, f"ä{passage}ä"),
        Doc(2, f"xĤ{passage}öy"),
        Doc(3, passage),
        Doc(4, None),
        Doc(5, passage[:99]),
    ]
    docs_df = with_clashing_columns(create_docs_df(spark, docs))
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    input_by_id = {row.doc_id: row.asDict() for row in docs_df.collect()}
    expected = [
        input_by_id[1],
        input_by_id[2] | {"text": "xy", "n_chars": 2},
        input_by_id[4],
        input_by_id[5],
    ]
    assert [row.asDict() for row in sorted(deduplicated_df.collect())] == expected


def test_no_documents(no_docs):
    assert remove_repeats(no_docs).collect() == []
