"""Apply NumPy and Arrow functions to a DataFrame's text column in size-bounded batches."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searoom.session import overridden

BATCH_BYTES, SLICE_BYTES = 4 << 20, 1 << 20
# Per-row overhead added to the text size, which bounds the number of short rows in a slice.
ROW_BYTES = 256


def use_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits the size of Arrow batches sent to Python workers.

    Several copies of each batch are held off-heap, where Spark does not track their memory use.
    """
    return overridden(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def _slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    row_sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
    offsets = np.flatnonzero(np.diff(np.cumsum(row_sizes) // slice_bytes, prepend=-1))
    for start, stop in pairwise([*offsets, batch.num_rows]):
        yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.Array], Mapping],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the non-null ``text`` column with the columns in ``schema``.

    ``kernel`` receives about ``slice_bytes`` of text per call and returns one value per text for
    each output column. Texts are never split, so a long text can exceed that size.
    """
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    output_schema = StructType(passthrough_fields + StructType.fromDDL(schema).fields)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_batch(batch, slice_bytes):
                columns = {
                    field.name: chunk[field.name] for field in passthrough_fields
                }
                yield pa.RecordBatch.from_pydict(
                    {**columns, **kernel(chunk["text"])}, arrow_schema
                )

    return df.mapInArrow(process_batches, output_schema)


class TokenisedTexts(NamedTuple):
    """Dictionary-encoded words in order: text index (``owners``) and vocabulary ID (``codes``)."""

    owners: np.ndarray
    codes: np.ndarray
    vocabulary: np.ndarray


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Tokenise texts on ASCII whitespace. The vocabulary holds distinct words as UTF-8 bytes."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().cast(pa.binary())
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    return TokenisedTexts(
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary.to_numpy(zero_copy_only=False),
    )
