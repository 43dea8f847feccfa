"""Column -> Column rules. All are native Spark expressions (no Python UDFs)."""

from tejado.functions.text import (
    assign_broker,
    clean_broker,
    clean_type,
    combine_types,
    parse_price,
    parse_rooms,
    split_location,
    strip_unicode,
)

__all__ = [
    "assign_broker",
    "clean_broker",
    "clean_type",
    "combine_types",
    "parse_price",
    "parse_rooms",
    "split_location",
    "strip_unicode",
]
