"""Spanning links of small link lists, for use inside tasks."""

from __future__ import annotations

import numpy as np


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links to one per vertex with the same connected components.

    Every vertex is linked to the smallest vertex it is connected to, so n connected
    vertices leave n - 1 links, however many pairs came in.
    """
    vertices, positions = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = positions[: len(left)], positions[len(left) :]
    label = np.arange(len(vertices))
    while True:
        smallest = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, smallest)
        np.minimum.at(new, b, smallest)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    linked = label != np.arange(len(vertices))
    return vertices[linked], vertices[label[linked]]
