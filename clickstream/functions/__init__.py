"""Column expressions built only from built-in Spark SQL functions."""

from clickstream.functions.nested import (
    bag_is_malformed,
    bag_maps,
    bag_size,
    decode_bag,
    decode_map,
    encode_bag,
    encode_map,
    map_is_malformed,
    map_text_lookup,
)
from clickstream.functions.text import (
    blank,
    bucket_by_threshold,
    cast_double_column,
    cast_int_column,
    conditional_column,
    is_decimal_text,
    is_int_text,
    is_blank,
    nullable_double,
    nullable_int,
)

__all__ = [
    "bag_is_malformed",
    "bag_maps",
    "bag_size",
    "blank",
    "bucket_by_threshold",
    "cast_double_column",
    "cast_int_column",
    "conditional_column",
    "decode_bag",
    "decode_map",
    "encode_bag",
    "encode_map",
    "is_blank",
    "is_decimal_text",
    "is_int_text",
    "map_is_malformed",
    "map_text_lookup",
    "nullable_double",
    "nullable_int",
]
