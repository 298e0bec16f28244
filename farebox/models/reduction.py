"""Adding up what the tasks of a solver pass return, however many tasks there are."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row

# Partial results that one task, or the driver at the end, merges.
FAN_IN = 64


def collect_merged(parts: DataFrame, partitions: int, merge, fan_in: int = FAN_IN) -> list[Row]:
    """Rows of ``parts``, which has about one row per partition, merged to at most ``fan_in`` rows.

    ``merge`` maps batches of such rows to one row, as ``mapInPandas`` takes it. Tasks merge ``fan_in``
    partitions each, level by level, so the driver's share does not grow with the table.
    """
    while partitions > fan_in:
        partitions = -(-partitions // fan_in)
        parts = parts.repartition(partitions).mapInPandas(merge, parts.schema)
    return parts.collect()


def sum_vectors(parts: DataFrame, partitions: int, fan_in: int = FAN_IN) -> np.ndarray | float:
    """Sum of the equally long arrays in the column ``v`` of ``parts``; 0 without rows."""

    def merge(batches):
        total = sum(np.sum(np.stack(pdf["v"].to_list()), axis=0) for pdf in batches if len(pdf))
        if np.ndim(total):
            yield pd.DataFrame({"v": [total.tolist()]})

    return sum(np.array(r["v"]) for r in collect_merged(parts, partitions, merge, fan_in))
