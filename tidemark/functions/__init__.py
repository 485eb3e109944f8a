"""Column-level helpers: text cleaning, number parsing, id padding and code decoding."""

from tidemark.functions.text import (
    clean_name,
    clean_name_column,
    decode_code,
    is_number,
    pad_id,
    to_measure,
    ustrip,
)

__all__ = [
    "clean_name",
    "clean_name_column",
    "decode_code",
    "is_number",
    "pad_id",
    "to_measure",
    "ustrip",
]
