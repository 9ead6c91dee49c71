"""Columns of equally long arrays of doubles as numpy tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def table(column: pa.Array) -> np.ndarray:
    """One line for each array in ``column``, without a Python object for any of them."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
