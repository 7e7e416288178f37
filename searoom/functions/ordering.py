"""Select whole rows with ``min`` and ``max``, which partially aggregate before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, struct, unix_micros


def sortable_struct(
    required: Sequence[Column | str], nullable: Sequence[str] = ()
) -> Column:
    """Build a struct that sorts ascending by the given columns, in order.

    ``required`` columns must be non-null. Nulls in ``nullable`` columns sort last, whereas a plain
    struct would sort them first.
    """
    fields = list(required)
    for name in nullable:
        fields += [isnull(name).alias(f"{name}_is_null"), col(name)]
    return struct(*fields)


def latest_first_sort_fields(time: str) -> list[Column]:
    """Return ``sortable_struct`` fields: a descending sort key for ``time``, then its value."""
    return [(-unix_micros(time)).alias(f"{time}_reversed"), col(time)]


def unpack_struct(
    struct_col: str, field_names: Sequence[str], suffix: str = ""
) -> list[Column]:
    """Extract the named struct fields as top-level columns."""
    return [
        col(f"{struct_col}.{name}").alias(f"{name}{suffix}") for name in field_names
    ]
