import json
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daymark.llm.token_counts import count_tokens, piece_counts
from daymark.llm.tokens import decode, encode
from daymark.llm.vocabulary import Vocabulary
from tests.comparison import assert_same_rows, get_executed_plan
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, create_docs_df

FRAGMENTS = [
    "a",
    "aa",
    "th",
    "ing",
    "É",
    "'s",
    "'ll",
    " ",
    "\n",
    "7",
    "!",
    "<|endoftext|>",
    "<|",
    "Σ",
    "́",
    "x" * 31,
]


def assert_encoding_matches_reference(vocabulary, tokenizer, texts):
    token_ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected
    decoded = [
        text.decode() for text in vocabulary.decode(token_ids, offsets).to_pylist()
    ]
    assert decoded == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(
    vocabulary, library, texts
):
    assert_encoding_matches_reference(vocabulary, library, texts)


def test_unicode_bmp_character_classes_match_reference(vocabulary, library):
    blocks = [range(start, start + 1024) for start in range(0, 0xD800, 1024)]
    assert_encoding_matches_reference(
        vocabulary,
        library,
        [
            " ".join(f"a{chr(code_point) * 2}." for code_point in block)
            for block in blocks
        ],
    )


def test_encodes_words_around_heap_length_threshold(vocabulary, library):
    assert_encoding_matches_reference(
        vocabulary, library, [("interthe" * 10)[:length] for length in range(58, 68)]
    )


def test_whitespace_preserving_vocabulary_round_trips():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert_encoding_matches_reference(
        Vocabulary(path),
        Tokenizer.from_file(path),
        [(doc.text or "")[:2000] for doc in EDGE_CASE_DOCS],
    )


def test_rejects_unsupported_tokenizer_settings(tmp_path, library):
    config = json.loads(library.to_str())
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(str(tmp_path / "dropout.json"))


def test_encodes_and_decodes_edge_case_documents_without_shuffle(
    odd_docs, vocabulary, library
):
    result_df = decode(encode(odd_docs, vocabulary), vocabulary)
    expected = []
    for doc in EDGE_CASE_DOCS:
        token_ids = library.encode(doc.text or "", add_special_tokens=False).ids
        text = library.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (doc.doc_id, len(token_ids), np.array(token_ids, "<u4").tobytes(), text)
        )
    assert_same_rows(result_df.collect(), expected)
    assert "Exchange" not in get_executed_plan(result_df)


def test_round_trip_fuses_into_one_map_in_arrow_and_matches_unfused(
    odd_docs, vocabulary
):
    encoded_df = encode(odd_docs, vocabulary)
    fused_df, unfused_df = (
        decode(df, vocabulary) for df in (encoded_df, encoded_df.select("*"))
    )
    assert [
        get_executed_plan(df).count("MapInArrow") for df in (fused_df, unfused_df)
    ] == [1, 2]
    assert_same_rows(fused_df.collect(), unfused_df.collect())


@pytest.mark.parametrize("common", [0, 20, 100_000])
def test_token_counts_match_reference_regardless_of_join_strategy(
    odd_docs, vocabulary, library, common
):
    texts = [(doc.doc_id, doc.text or "") for doc in EDGE_CASE_DOCS]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(library.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]
    assert_same_rows(count_tokens(odd_docs, vocabulary, common).collect(), expected)


def test_salts_frequent_pre_token_too_long_to_broadcast(spark, vocabulary, library):
    docs = [
        Doc(doc_id, f"w{doc_id} {'=' * 300}" if doc_id % 3 == 0 else f"w{doc_id}")
        for doc_id in range(90)
    ]
    docs += [Doc(None, "=" * 300), docs[0]]
    counts_df = count_tokens(create_docs_df(spark, docs), vocabulary)
    expected = [
        (
            doc.doc_id,
            len(doc.text),
            len(library.encode(doc.text, add_special_tokens=False)),
        )
        for doc in docs
    ]
    assert_same_rows(counts_df.collect(), expected)
    assert "_salt" in get_executed_plan(counts_df)


def test_piece_counts_returns_one_row_per_pre_token(spark, vocabulary, library):
    counts_df = piece_counts(
        create_docs_df(spark, [Doc(1, "The the, zqx"), Doc(2, "THE")]), vocabulary
    )
    assert sorted(counts_df.collect()) == [
        (b",", 1, 1),
        (b"the", 3, 1),
        (b"zqx", 1, len(library.encode("zqx"))),
    ]


def test_no_documents(no_docs, vocabulary):
    assert decode(encode(no_docs, vocabulary), vocabulary).collect() == []
    assert count_tokens(no_docs, vocabulary).collect() == []
