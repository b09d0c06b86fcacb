"""Feature counts over a whole corpus, gathered in arrays of fixed size.

Every task adds up its own share in one array and sends it on in blocks; the blocks are summed by
number. What is sent grows with the number of tasks, and what reaches the driver has a fixed size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blocktables.llm.words import slices

BLOCK = 1 << 15


def corpus_counts(texts: DataFrame, features: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """Counts of features 0 to `size` - 1, as int64 of shape (2, size): in all texts, and in those marked as `target`.

    `texts` has the columns `text` and `target` (boolean, null is false). `features` gets a text column
    and returns the number of each feature found and the row that it was found in.
    """
    blocks = -(-size // BLOCK)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, blocks * BLOCK), np.uint32)
        for batch in slices(batches):
            found, row = features(batch["text"])
            target = batch["target"].fill_null(False).to_numpy(zero_copy_only=False)
            for k, chosen in enumerate((found, found[target[row]])):
                counts[k] += np.bincount(chosen, minlength=blocks * BLOCK).astype(np.uint32)
        if counts[0].any():
            for block in range(blocks):
                part = counts[:, block * BLOCK:(block + 1) * BLOCK]
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([part.tobytes()], pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch["block"].to_pylist(), batch["counts"]):
                part = np.frombuffer(part.as_py(), np.uint32)
                totals[block] = totals.get(block, 0) + part.astype(np.int64)
        for block, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([total.tobytes()], pa.binary())], ["block", "counts"])

    schema = "block long, counts binary"
    result = np.zeros((2, blocks * BLOCK), np.int64)
    for row in texts.select("text", "target").mapInArrow(gather, schema).repartition(min(blocks, 64), "block").mapInArrow(add, schema).collect():
        result[:, row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.frombuffer(row["counts"], np.int64).reshape(2, BLOCK)
    return result[:, :size]


def row_sums(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The sum of `values` for each of `n` rows."""
    return np.bincount(rows, values, minlength=n)
