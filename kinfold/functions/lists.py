"""Ordered list aggregation, since `collect_list` alone does not guarantee order."""

from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def collect_ranked(value: str, rank: str, condition: str) -> str:
    """Return an aggregate that collects a (rank, value) struct for each row matching `condition`."""
    return f"collect_list(IF({condition}, named_struct('rank', {rank}, 'value', {value}), NULL))"


def sort_by_rank(ranked_array: str, row_type: DataType) -> str:
    """Sort a `collect_ranked`-style array by ascending rank and return its values, which hold rows of `row_type`."""
    if _is_sortable(row_type):
        return f"sort_array({ranked_array}).value"
    # A custom comparator is several times slower, but never compares the unsortable values.
    return f"array_sort({ranked_array}, (a, b) -> IF(a.rank < b.rank, -1, IF(a.rank > b.rank, 1, 0))).value"


def collect_ordered_rows(rank: str, row_type: DataType, value: str = "row") -> str:
    """Return an aggregate that collects `value` for each non-null `row`, ordered by ascending rank."""
    return sort_by_rank(collect_ranked(value, rank, "row IS NOT NULL"), row_type)


def _is_sortable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_sortable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_sortable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))
