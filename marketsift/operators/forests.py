"""Partition-local contraction of connected components into star graphs.

This module is pickled by value for executors, so it must not import other modules from this library.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def min_reachable_nodes(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest node index in its component, given edges ``a[i]``-``b[i]``."""
    labels = np.arange(count)
    while (labels_differ := labels[a] != labels[b]).any():
        a = labels[a[labels_differ]]
        b = labels[b[labels_differ]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels


def contract(
    batches: Iterator[pa.RecordBatch], most_edges: int
) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs, in chunks of about ``most_edges``.

    Each output edge links a ``node`` to ``other``, the smallest node in its component within the chunk.
    """
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= most_edges:
            yield _build_star_edges(buffer)
            buffer = []
    if buffer:
        yield _build_star_edges(buffer)


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([batch[side] for side in "ab" for batch in batches])
    node_ids = np.zeros(len(endpoints), np.int64)
    for field in (
        endpoints.flatten() if pa.types.is_struct(endpoints.type) else [endpoints]
    ):
        ranks = np.unique(field.to_numpy(zero_copy_only=False), return_inverse=True)[1]
        _, first_indices, node_ids = np.unique(
            node_ids * len(endpoints) + ranks, return_index=True, return_inverse=True
        )
    nodes = endpoints.take(first_indices)
    return pa.record_batch(
        {
            "node": nodes,
            "other": nodes.take(
                min_reachable_nodes(len(nodes), *np.split(node_ids, 2))
            ),
        }
    )
