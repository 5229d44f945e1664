"""Linear assignment solver for matching the segments of two models."""

import numpy as np


def solve_linear_assignment(gains: np.ndarray) -> list[int]:
    """Assign a distinct column to each row of a square integer matrix, maximising the total gain.

    Rows are added one at a time along the best augmenting path to a free column, reassigning the rows on that path.
    """
    row_by_col = {}
    for row, row_gains in enumerate(gains):
        best_gains = row_gains.copy()
        predecessors = {}
        pending = set(row_by_col)
        while pending:
            from_col = pending.pop()
            new_gains = (
                best_gains[from_col]
                + gains[row_by_col[from_col]]
                - gains[row_by_col[from_col], from_col]
            )
            improved_cols = np.flatnonzero(new_gains > best_gains).tolist()
            best_gains[improved_cols] = new_gains[improved_cols]
            predecessors |= dict.fromkeys(improved_cols, from_col)
            pending |= row_by_col.keys() & improved_cols
        col = max(
            (j for j in range(len(gains)) if j not in row_by_col),
            key=best_gains.__getitem__,
        )
        while col in predecessors:
            row_by_col[col] = row_by_col[predecessors[col]]
            col = predecessors[col]
        row_by_col[col] = row
    return sorted(row_by_col, key=row_by_col.get)
