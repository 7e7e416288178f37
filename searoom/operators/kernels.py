"""Apply a NumPy function to each of a large number of small groups."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = dict[str, np.ndarray]


def take(columns: Columns, indices: np.ndarray | slice | list[int]) -> Columns:
    """Return the rows at the given indices."""
    return {name: values[indices] for name, values in columns.items()}


def to_matrix(columns: Columns, names: Sequence[str], prefix: str = "") -> np.ndarray:
    """Stack the named columns into a matrix with one row per input row."""
    return np.column_stack([columns[prefix + name] for name in names])


def _concat_parts(parts: Sequence[Columns]) -> Columns:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[list[Columns]]:
    """Yield the groups completed by each sorted batch, buffering groups that span batches."""
    pending_parts, pending_key = [], None
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        key_changed = np.any(
            [columns[key][1:] != columns[key][:-1] for key in keys], axis=0
        )
        complete_groups = []
        for start, stop in pairwise(
            [0, *np.flatnonzero(key_changed) + 1, batch.num_rows]
        ):
            key = [columns[name][start] for name in keys]
            if pending_parts and key != pending_key:
                complete_groups.append(_concat_parts(pending_parts))
                pending_parts = []
            pending_parts.append(take(columns, slice(start, stop)))
            pending_key = key
        if complete_groups:
            yield complete_groups
    if pending_parts:
        yield [_concat_parts(pending_parts)]


@dataclass(frozen=True)
class MultiGroupKernel:
    """A kernel that processes several complete groups per call, indexed in order by ``group``."""

    kernel: Callable[[Columns], Columns]

    def __call__(self, *groups: Columns) -> Columns:
        sizes = [len(next(iter(group.values()))) for group in groups]
        return self.kernel(
            _concat_parts(groups) | {"group": np.repeat(np.arange(len(sizes)), sizes)}
        )


def map_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    kernel: Callable[[Columns], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each group, sorted by ``order_by``, and return the ``schema`` columns.

    This works like ``applyInPandas`` but packs many groups into one Arrow batch, which is several
    times faster for groups of about a hundred rows. Columns must not contain nulls. Strings and
    arrays are passed with object dtype. The caller must bound the group size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _iter_complete_groups(batches, keys):
            results = (
                [kernel(*groups)]
                if isinstance(kernel, MultiGroupKernel)
                else [*map(kernel, groups)]
            )
            yield pa.RecordBatch.from_pydict(_concat_parts(results), arrow_schema)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_batches, schema)
    )
