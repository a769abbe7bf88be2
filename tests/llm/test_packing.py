from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daymark.llm.packing import assemble_sequences, pack_documents
from daymark.llm.round_robin import UNIT, Schedule, compute_quanta
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, create_docs_df, generate_text

SOURCES = ["web", "web", "web", "books", "code", None]
MIXED_SOURCE_DOCS = [
    Doc(doc_id, generate_text(doc_id, doc_id % 50), source=SOURCES[doc_id % 6])
    for doc_id in range(300)
]


def simulate_deficit_round_robin(sizes, weights, window):
    """Simulate deficit round-robin and return the ``(queue, token)`` pair at each stream position."""
    remaining = np.array(sizes)
    deficits = [0] * len(sizes)
    stream = []
    while remaining.any():
        quanta = compute_quanta(
            np.where(remaining, weights, 0), np.where(remaining, sizes, 0), window
        )
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while remaining[queue] and deficits[queue] >= UNIT:
                stream.append((queue, sizes[queue] - remaining[queue]))
                deficits[queue] -= UNIT
                remaining[queue] -= 1
    return stream


def assert_packs_all(pieces, docs, tokenizer, window):
    """Assert that pieces are contiguous, stay within sequence boundaries and contain every token exactly once."""
    position = 0
    actual = Counter()
    expected = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (
            divmod(position, window) == (piece.sequence_id, piece.offset)
            and 0 < piece.length <= window - piece.offset
        )
        position += piece.length
        token_ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(token_ids) == piece.length
        actual.update(
            (piece.doc_id, piece.source, piece.doc_tokens, *token)
            for token in enumerate(token_ids, piece.start)
        )
    for doc in docs:
        token_ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc.doc_id, doc.source, len(token_ids), *token)
            for token in enumerate(token_ids)
        )
    assert actual == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.sampled_from([0, 0.01, 1, 2.5])), min_size=1
    ),
    st.integers(1, 20),
)
def test_schedule_matches_round_robin_simulation(queues, window):
    sizes, weights = zip(*queues)
    schedule = Schedule(sizes, weights, window)
    stream = {}
    for queue, size in enumerate(sizes):
        starts = np.arange(0, size, 7)
        turns = schedule.turns(
            np.full_like(starts, queue), starts, np.minimum(starts + 7, size)
        )
        for _, first_token, length, position in zip(*turns):
            stream |= {
                position + offset: (queue, first_token + offset)
                for offset in range(length)
            }
    assert stream == dict(
        enumerate(simulate_deficit_round_robin(sizes, weights, window))
    )


def get_sequence_mixtures(pieces):
    token_counts = defaultdict(Counter)
    for piece in pieces:
        token_counts[piece.sequence_id][piece.source] += piece.length
    return [token_counts[sequence_id] for sequence_id in range(len(token_counts))]


def test_sequences_match_corpus_mixture_regardless_of_partitioning(
    spark, vocabulary, library
):
    pieces = pack_documents(
        create_docs_df(spark, MIXED_SOURCE_DOCS), vocabulary, 1, window=256
    ).collect()
    assert_packs_all(pieces, MIXED_SOURCE_DOCS, library, 256)
    corpus_mixture = sum(get_sequence_mixtures(pieces), Counter())
    for mixture in get_sequence_mixtures(pieces)[:-1]:
        assert all(
            abs(mixture[source] - 256 * count / corpus_mixture.total()) < 3
            for source, count in corpus_mixture.items()
        )
    assert set(
        pack_documents(
            create_docs_df(spark, MIXED_SOURCE_DOCS[::-1]).repartition(3),
            vocabulary,
            1,
            window=256,
        ).collect()
    ) == set(pieces)


def test_weights_apply_until_source_is_exhausted(spark, vocabulary, library):
    pieces = pack_documents(
        create_docs_df(spark, MIXED_SOURCE_DOCS),
        vocabulary,
        1,
        window=100,
        weights={"web": 1, "books": 2, "absent": 5},
    ).collect()
    assert_packs_all(pieces, MIXED_SOURCE_DOCS, library, 100)
    mixtures = get_sequence_mixtures(pieces)
    mixtures_with_books = [mixture for mixture in mixtures if mixture["books"]][:-1]
    assert all(abs(mixture["books"] - 200 / 3) < 2 for mixture in mixtures_with_books)
    assert (
        abs(
            sum(mixture["books"] for mixture in mixtures_with_books)
            - len(mixtures_with_books) * 200 / 3
        )
        < 2
    )
    assert mixtures[len(mixtures_with_books) + 2] == {"web": 100} and mixtures[
        -1
    ].keys() <= {"code", None}


def test_packs_edge_case_documents_with_more_sources_than_queues(
    odd_docs, vocabulary, library
):
    pieces_df = pack_documents(odd_docs, vocabulary, 1, max_queues=1)
    pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    assert_packs_all(pieces, EDGE_CASE_DOCS, library, 2048)
    sequences = [
        row.ids for row in sorted(assemble_sequences(pieces_df, pad_id=0).collect())
    ]
    assert b"".join(sequences) == b"".join(piece.ids for piece in pieces).ljust(
        4 * 2048 * len(sequences), b"\0"
    )


def test_handles_empty_input_and_rejects_negative_weights(no_docs, vocabulary):
    assert pack_documents(no_docs, vocabulary, 1).collect() == []
    with pytest.raises(ValueError, match="negative"):
        pack_documents(no_docs, vocabulary, 1, weights={"web": -1})
