"""The two pieces of per-row Python that run inside Spark's Python workers.

Spark has no Unicode normalisation function and can't sort or aggregate the rows
of a stream's micro-batch by themselves, so these small helpers run on Arrow
batches.  The module is pickled by value, so executors
need no installed copy of the package to run them.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def clean_city_names(city: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, lower case; null stays null."""
    return city.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def earliest_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the rows with one record_id, one with the least arrival_time.

    Copies are dropped whenever the rows held have doubled, so a reading that
    was sent very often takes no more memory than any other.
    """
    held, rows, kept = [], 0, 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows > 2 * kept:
            held = _earliest(held)
            rows = kept = sum(part.num_rows for part in held)
    yield from _earliest(held)


def _earliest(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(batches).combine_chunks()
    if not table.num_rows:
        return []
    ids = table["record_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    codes = (ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids).indices.to_numpy()
    order = np.lexsort((table["arrival_time"].cast(pa.int64()).to_numpy(), codes))
    first = np.diff(codes[order], prepend=-1) != 0
    return table.take(pa.array(order[first])).to_batches()
