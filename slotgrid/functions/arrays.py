"""Sparse array helpers: shuffle only the populated entries, then expand them to dense arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_entries(offset: Column, value: Column) -> Column:
    """Aggregate a group into ``(offset, value)`` entries sorted by ascending 0-based offset.

    Offsets must be unique within a group, which bounds the group size by the dense array length.
    """
    entry = F.struct(offset.cast("int").alias("offset"), value.alias("value"))
    return F.sort_array(F.collect_list(entry))


def densify_entries(entries: Column, length: Column, fill: Column) -> Column:
    """Expand ``sorted_entries`` output to a dense array in linear time.

    If ``entries`` is null, every element is ``fill``.
    """

    def pad_entry(entry: Column, index: Column) -> Column:
        prev_offset = F.coalesce(F.get(entries, index - 1)["offset"], F.lit(-1))
        return F.array_append(
            F.array_repeat(fill, entry["offset"] - prev_offset - 1), entry["value"]
        )

    head = F.flatten(F.transform(entries, pad_entry))
    tail = F.array_repeat(fill, length - F.element_at(entries, -1)["offset"] - 1)
    return F.coalesce(F.concat(head, tail), F.array_repeat(fill, length))
