"""Connected components of a graph given as edges between integer keys."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordtide.operators.graph import connected_components
from wordtide.settings import ROWS_PER_CHUNK
from wordtide.storage import stored


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Replace each label with its component's minimum, given edges between ``labels[src]`` and ``labels[dst]``."""
    unique_labels, inverse = np.unique(labels, return_inverse=True)
    root = np.arange(len(unique_labels))
    edges = np.array([inverse[src], inverse[dst]])
    while (edges := root[edges[:, edges[0] != edges[1]]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return unique_labels[root[inverse]]


def spanning_links(old_labels: np.ndarray, new_labels: np.ndarray) -> np.ndarray:
    """Return a two-row array with one edge for each label that was merged into another."""
    _, first_idx = np.unique(old_labels, return_index=True)
    return np.array([old_labels, new_labels])[
        :, first_idx[old_labels[first_idx] != new_labels[first_idx]]
    ]


def components_of(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``component``, identified by the component's smallest node.

    The edges are counted first. Distributed contraction takes several passes, so graphs with at most
    ``ROWS_PER_CHUNK`` edges are processed in a single partition instead.
    """
    edges = stored(edges.toDF("a", "b").filter("a != b"))
    if edges.count() > ROWS_PER_CHUNK.get(edges.sparkSession):
        return stored(connected_components(edges).select("node", "component"))
    return stored(
        edges.repartition(1).mapInArrow(
            _contract_partition, "node long, component long"
        )
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.zeros((2, 0), np.int64), *([batch["a"], batch["b"]] for batch in batches)]
    )
    nodes, endpoint_indices = np.unique(edges, return_inverse=True)
    yield pa.record_batch(
        {"node": nodes, "component": merge_labels(nodes, *endpoint_indices)}
    )
