"""Helpers for splitting and formatting lines of text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(text: Column, separator: str) -> Column:
    """Split on a single-character separator, dropping only trailing empty fields."""
    trimmed = F.rtrim(text, F.lit(separator))
    return F.when(trimmed == "", F.array()).otherwise(
        F.split(trimmed, re.escape(separator))
    )


def words(line: Column) -> Column:
    """Split a line into space-separated tokens.

    Each leading or repeated space produces an empty token. An empty line produces
    one empty token, and a line containing only spaces produces none.
    """
    return F.when(line == "", F.array(line)).otherwise(split_fields(line, " "))


def format_tuple(key: Column | str, value: Column | str) -> Column:
    """Format a pair as ``(key,value)``, without quoting or escaping."""
    return F.concat(F.lit("("), key, F.lit(","), value, F.lit(")"))
