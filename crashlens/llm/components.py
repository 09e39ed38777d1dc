"""Small connected components inside one block of comparisons."""

from __future__ import annotations

import numpy as np


def smallest_linked(links: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a boolean matrix, the smallest id that its links lead to, itself included.

    Linking every node to that id keeps the components of the block with one
    edge per node instead of one per link.
    """
    rows, columns = row_ids.copy(), column_ids.copy()
    most = np.iinfo(np.int64).max
    while True:
        new_columns = np.minimum(columns, np.where(links, rows[:, None], most).min(0, initial=most))
        new_rows = np.minimum(rows, np.where(links, new_columns, most).min(1, initial=most))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns
