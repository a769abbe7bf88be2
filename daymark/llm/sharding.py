"""Co-locate linked documents in shards using balanced label propagation (Ugander and Backstrom, WSDM 2013).

Implemented entirely with the DataFrame API. The driver collects only a few aggregates per shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    crc32,
    get,
    inline,
    least,
    length,
    lit,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from daymark.llm.frames import (
    doc_id,
    hash_range_bucket,
    salted_lookup,
    store,
    total,
    utf8,
    with_group_aggregates,
)
from daymark.operators.ordering import (
    SLICE,
    add_row_numbers,
    slice_by_range,
    add_prefix_sums,
)
from daymark.runtime import get_shuffle_partitions


def shard_documents(
    docs: DataFrame,
    shards: int,
    links: DataFrame | None = None,
    max_rounds: int = 20,
    slack: float = 0.05,
) -> DataFrame:
    """Assign documents to shards of similar byte size with few cross-shard links.

    Returns ``(doc_id, size, text_crc32, shard, slot)`` for every row. ``size`` is the text's UTF-8 byte length
    plus 1; null text is treated as empty. ``links`` has two columns of document ids; by default identical texts
    are linked. Linked documents are assigned by ``propagate_labels``. Unlinked documents then balance the load, so
    that each shard is within one document of the mean. If there are too few for that, a shard may exceed the mean
    by the fraction ``slack``. A group too large for one shard is split.

    ``slot`` is the zero-based row number within a shard, in a deterministic pseudo-random order. Linked rows that
    share an id move together. Null ids have no links, and links to unknown ids are ignored.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    text = utf8("text")
    metadata_cols = [
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    ]
    metadata = store(
        docs.select(doc_id(), *metadata_cols, unhex(sha2(text, 256)).alias("digest"))
    )
    edges = store(
        _symmetrize_edges(_equal_text_links(metadata) if links is None else links)
    )
    min_neighbours = edges.groupBy("doc_id").agg(
        least("doc_id", F.min("neighbour")).alias("seed")
    )
    metadata = store(metadata.drop("digest").join(min_neighbours, "doc_id", "left"))

    linked = metadata.filter(col("seed").isNotNull())
    unlinked = metadata.filter(col("seed").isNull())
    linked_size = total(linked, "size")
    unlinked_size = total(unlinked, "size")
    capacity = int(max(linked_size + unlinked_size, (1 + slack) * linked_size) / shards)
    nodes = linked.groupBy("doc_id", "seed").agg(F.sum("size").alias("size"))
    labels = propagate_labels(
        _initial_labels(nodes, shards, linked_size), edges, shards, capacity, max_rounds
    )

    assigned_unlinked = _assign_shards(
        _with_random_order(unlinked),
        ["draw"],
        _balance_loads(_shard_loads(labels, shards), unlinked_size),
    )
    assigned = store(
        linked.join(labels.drop("size"), "doc_id").unionByName(
            assigned_unlinked.drop("draw")
        )
    )
    numbered = add_row_numbers(
        _with_random_order(assigned), ["shard"], ["draw"], "slot"
    )
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")


def propagate_labels(
    labels: DataFrame, edges: DataFrame, shards: int, capacity: int, max_rounds: int
) -> DataFrame:
    """Refine ``(doc_id, size, shard)`` assignments over the symmetric edge list ``(doc_id, neighbour)``.

    In each round, every document proposes a move to the shard with the most of its neighbours. Each shard accepts
    moves in descending order of gain, up to its ``capacity``. All moves in a round go either to higher or to lower
    shard numbers, so two neighbours never swap shards. Stops when no move with a positive gain fits, or after
    ``max_rounds``.
    """
    labels = store(labels)
    for _ in range(max_rounds):
        free_capacity = lit([capacity - load for load in _shard_loads(labels, shards)])
        proposals = store(_propose_moves(labels, edges, free_capacity))
        to_higher_shard = col("target") > col("shard")
        gain_by_direction = dict(
            proposals.groupBy(to_higher_shard).sum("gain").collect()
        )
        if not gain_by_direction:
            break
        proposals = proposals.filter(
            to_higher_shard == max(sorted(gain_by_direction), key=gain_by_direction.get)
        )
        with_sort_keys = proposals.withColumns(
            {"loss": -col("gain"), "draw": xxhash64("doc_id")}
        )
        sliced = slice_by_range(with_sort_keys, ["target", "loss", "draw"])
        with_prefix_sums = add_prefix_sums(
            sliced, ["target"], ["loss", "draw"], {"ahead": col("size")}
        )
        moves = with_prefix_sums.filter(
            col("ahead") + col("size") <= free_capacity[col("target")]
        ).select("doc_id", "target")
        with_moves = labels.join(moves, "doc_id", "left")
        labels = store(
            with_moves.select(
                "doc_id", "size", coalesce("target", "shard").alias("shard")
            )
        )
    return labels


def _propose_moves(
    labels: DataFrame, edges: DataFrame, free_capacity: Column
) -> DataFrame:
    """Return documents with more neighbours in another shard that can fit them, adding ``target`` and ``gain``."""
    neighbour_shards = labels.select(
        col("doc_id").alias("neighbour"), col("shard").alias("target")
    )
    votes = (
        salted_lookup(edges, neighbour_shards, "neighbour", "doc_id")
        .dropna()
        .groupBy("doc_id", "target")
        .count()
    )
    votes_by_doc = votes.groupBy("doc_id").agg(
        collect_list(struct("count", "target")).alias("votes")
    )
    with_votes = labels.join(votes_by_doc, "doc_id")
    current = get(F.filter("votes", lambda vote: vote["target"] == col("shard")), 0)
    best = array_max(
        F.filter("votes", lambda vote: free_capacity[vote["target"]] >= col("size"))
    )
    gain = best["count"] - zeroifnull(current["count"])
    return (
        with_votes.withColumns({"target": best["target"], "gain": gain})
        .filter(col("gain") > 0)
        .drop("votes")
    )


def _equal_text_links(df: DataFrame) -> DataFrame:
    """Link identical texts to their minimum ``doc_id``, forming a star graph to avoid generating all pairs."""
    aggregates = [F.min("doc_id").alias("first"), F.count("doc_id").alias("copies")]
    duplicates = with_group_aggregates(
        df, "digest", "doc_id", aggregates, lambda groups: groups.filter("copies > 1")
    )
    return duplicates.select("doc_id", "first")


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    left_id = col("one").cast("long")
    right_id = col("other").cast("long")
    directed_edges = (
        struct(src.alias("doc_id"), dst.alias("neighbour"))
        for src, dst in ((left_id, right_id), (right_id, left_id))
    )
    return (
        links.toDF("one", "other")
        .filter(left_id != right_id)
        .select(inline(array(*directed_edges)))
        .distinct()
    )


def _initial_labels(nodes: DataFrame, shards: int, total_size: int) -> DataFrame:
    """Build a balanced initial assignment that keeps documents with the same minimum neighbour id adjacent."""
    hashed = nodes.withColumns({"seed": xxhash64("seed"), "draw": xxhash64("doc_id")})
    assigned = _assign_shards(
        slice_by_range(store(hashed), ["seed", "draw"]),
        ["seed", "draw"],
        [total_size / shards] * shards,
    )
    return assigned.select("doc_id", "size", "shard")


def _with_random_order(df: DataFrame) -> DataFrame:
    hashed = df.withColumn("draw", xxhash64("doc_id", "text_crc32", "size"))
    return hashed.withColumn(
        SLICE, hash_range_bucket("draw", 8 * get_shuffle_partitions(df.sparkSession))
    )


def _assign_shards(
    sliced: DataFrame, order_by: Sequence[str], byte_quotas: Sequence[float]
) -> DataFrame:
    """Add ``shard`` by splitting the rows, sorted by ``order_by``, into contiguous ranges sized by ``byte_quotas``."""
    midpoint = col("before") + col("size") / 2
    boundaries = lit(list(accumulate(byte_quotas))[:-1]).cast("array<double>")
    with_offsets = add_prefix_sums(sliced, [], order_by, {"before": col("size")})
    return with_offsets.withColumn(
        "shard", size(F.filter(boundaries, lambda boundary: boundary <= midpoint))
    ).drop("before")


def _shard_loads(labels: DataFrame, shards: int) -> list[int]:
    size_by_shard = dict(labels.groupBy("shard").sum("size").collect())
    return [size_by_shard.get(shard, 0) for shard in range(shards)]


def _balance_loads(loads: Sequence[int], extra_bytes: int) -> list[float]:
    """Return each shard's share of ``extra_bytes``, equalizing the least-loaded shards (water-filling)."""
    target_load = min(
        (cumulative_load + extra_bytes) / count
        for count, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    return [max(target_load - load, 0.0) for load in loads]
