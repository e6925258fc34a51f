"""Remember which messages of a log have landed, in little memory.

A file log may hold copies of a message, however late, and none may land twice. The
stream therefore remembers every position that it has read. Offsets of a partition
follow each other with few gaps, so what it keeps for each block of BLOCK offsets are
the runs of neighbouring offsets already read: a finished block takes one run, not an
entry for each of its messages.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Workers get this module's functions with the query, so they need no installation of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 1 << 12


def runs_of(read: np.ndarray) -> list[int]:
    """First places of the runs of true values, each followed by the place after its last."""
    return np.flatnonzero(np.diff(np.concatenate([[False], read, [False]]).astype(np.int8))).tolist()


def from_runs(runs: list[int]) -> np.ndarray:
    """The opposite of ``runs_of``, for a whole block."""
    borders = np.zeros(BLOCK + 1, np.int8)
    borders[runs] = 1
    return np.cumsum(borders[:-1]) % 2 == 1


def _new_messages(key: Any, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    read = from_runs(state.get[0] if state.exists else [])
    for batch in batches:
        place = (batch["offset"] % BLOCK).to_numpy()
        is_new = ~read[place] & ~pd.Series(place).duplicated().to_numpy()
        read[place] = True
        yield batch[is_new]
    state.update((runs_of(read),))


def first_readings(stream: DataFrame) -> DataFrame:
    """Drop messages of a stream whose position (topic, partition, offset) was read before.

    All columns travel through Python workers, so select the needed ones first.
    """
    blocks = stream.withColumn("block", F.floor(F.col("offset") / BLOCK))
    state = T.StructType([T.StructField("runs", T.ArrayType(T.IntegerType()))])
    return blocks.groupBy("topic", "partition", "block").applyInPandasWithState(
        _new_messages, blocks.schema, state, "append", GroupStateTimeout.NoTimeout).drop("block")
