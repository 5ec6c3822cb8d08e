"""Column expressions for labels, review text and payloads."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, lower, sha2, split, trim, unhex


def tidy_label(label: Column | str) -> Column:
    """Normalize a status or other label by trimming and lowercasing it."""
    return lower(trim(label))


def tokens(text: Column | str) -> Column:
    """Tokenize the lowercased text into maximal runs of a-z, preserving order."""
    return array_remove(split(lower(text), "[^a-z]+"), "")


def content_hash(content: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a payload or text, for equality comparisons."""
    return unhex(sha2(content, 256))
