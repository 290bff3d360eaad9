"""Word counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.text import words


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Return ``(word, count)`` for a DataFrame of text lines, splitting on spaces only."""
    tokens = lines.select(F.explode_outer(words(F.col(column))).alias("word"))
    return tokens.filter("word IS NOT NULL").groupBy("word").count()
