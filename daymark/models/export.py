"""Export trained trees as an MLlib model that scores rows in the JVM and can be loaded by any Spark application."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from daymark.models.growing import Tree
from daymark.models.histograms import resolve_mmap_filesystem

_INT, _DOUBLE = pa.int32(), pa.float64()
_SPLIT_TYPE = pa.struct(
    {
        "featureIndex": _INT,
        "leftCategoriesOrThreshold": pa.list_(_DOUBLE),
        "numCategories": _INT,
    }
)
_NODE_TYPE = pa.struct(
    {
        "id": _INT,
        "prediction": _DOUBLE,
        "impurity": _DOUBLE,
        "impurityStats": pa.list_(_DOUBLE),
        "rawCount": pa.int64(),
    }
    | {"gain": _DOUBLE, "leftChild": _INT, "rightChild": _INT, "split": _SPLIT_TYPE}
)


def as_mllib_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    edges: Mapping[int, np.ndarray],
    label: str,
    folder: str,
) -> GBTClassificationModel:
    """Save the trees under ``folder`` in MLlib's format and load them back as a model.

    ``edges`` maps each feature's stored index to its bin edges, in the order of the model's feature vector.
    """
    uid = f"GBTClassifier_{uuid.uuid4().hex[:12]}"
    fs, path = resolve_mmap_filesystem(f"{folder}/{uid}")

    def build_metadata_json(class_name: str, **extra_fields: int) -> str:
        base_fields = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": uid,
        }
        params = {
            "paramMap": {"labelCol": label},
            "defaultParamMap": {"impurity": "variance"},
        }
        return json.dumps(base_fields | params | extra_fields)

    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _flatten_tree(tree, edges)
    ]
    # Each tree has weight 0.5 because MLlib's margin is half the log odds.
    tree_metadata = [
        (tree_id, build_metadata_json("regression.DecisionTreeRegressionModel"), 0.5)
        for tree_id in range(len(trees))
    ]
    tables = {
        "data": pa.array(nodes, pa.struct({"treeID": _INT, "nodeData": _NODE_TYPE})),
        "treesMetadata": pa.array(
            tree_metadata,
            pa.struct({"treeID": _INT, "metadata": pa.string(), "weights": _DOUBLE}),
        ),
    }
    for name, rows in tables.items():
        fs.create_dir(f"{path}/{name}")
        pq.write_table(
            pa.Table.from_struct_array(rows),
            f"{path}/{name}/part-0.parquet",
            filesystem=fs,
        )
    fs.create_dir(f"{path}/metadata")
    with fs.open_output_stream(f"{path}/metadata/part-0") as sink:
        sizes = {"numFeatures": len(edges), "numTrees": len(trees)}
        sink.write(
            build_metadata_json(
                "classification.GBTClassificationModel", **sizes
            ).encode()
        )
    return GBTClassificationModel.read().session(spark).load(f"{folder}/{uid}")


def _flatten_tree(tree: Tree, edges: Mapping[int, np.ndarray]) -> list[tuple]:
    """Return the tree's nodes ordered by ID. Split ``k`` (1-based) has children ``2k - 1`` and ``2k``."""
    feature_indices = list(edges)
    leaf_node_ids = [0]
    internal_nodes = {}
    for split_no, ((leaf, feature_index, condition), gain) in enumerate(
        zip(tree.splits, tree.gains), 1
    ):
        rule = (
            ([edges[feature_index][condition]], -1)
            if isinstance(condition, int)
            else (np.flatnonzero(~condition).tolist(), len(condition))
        )
        internal_nodes[leaf_node_ids[leaf]] = (
            gain,
            2 * split_no - 1,
            2 * split_no,
            (feature_indices.index(feature_index), *rule),
        )
        leaf_node_ids[leaf] = 2 * split_no - 1
        leaf_node_ids.append(2 * split_no)

    moments = np.zeros((2 * len(internal_nodes) + 1, 3))
    nodes = []
    moments[leaf_node_ids] = np.transpose(
        [tree.rows * tree.values**power for power in range(3)]
    )
    for node_id in reversed(range(len(moments))):
        gain, left, right, split = internal_nodes.get(
            node_id, (0.0, -1, -1, (-1, [], -1))
        )
        if node_id in internal_nodes:
            moments[node_id] = moments[left] + moments[right]
        count, total, sum_squares = stats = moments[node_id].tolist()
        mean = total / count
        nodes.append(
            (
                node_id,
                mean,
                max(sum_squares / count - mean**2, 0.0),
                stats,
                int(count),
                gain / count,
                left,
                right,
                split,
            )
        )
    return nodes[::-1]
