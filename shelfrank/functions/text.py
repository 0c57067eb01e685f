"""Column expressions for text processing."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, regexp_extract_all

# A token is a run of at least two Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# The characters with the Unicode property White_Space.
WHITESPACE_CHARS = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def tokenize(text: Column | str) -> Column:
    """Split the full text into lowercase tokens, preserving their order."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)
