"""Read and write folders of UTF-8 text files, one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.text import format_tuple
from edgewise.sources.folders import Folder

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_IS_FIRST_ROW_IN_FILE = f"monotonically_increasing_id() % {2**33} = 0"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``(value)`` row per line, splitting on LF, CR or CRLF and keeping empty lines."""
    return spark.read.text(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write each non-null ``value``, followed by LF, to a folder that must not exist."""
    Folder(lines.sparkSession, path).require_absent()
    _escape_leading_bom(lines).write.text(path)


def write_tuples(df: DataFrame, key_column: str, value_column: str, path: str) -> None:
    """Write two columns as ``(key,value)`` lines to a folder that must not exist."""
    write_lines(df.select(format_tuple(key_column, value_column).alias("value")), path)


def _escape_leading_bom(lines: DataFrame) -> DataFrame:
    """Prepend an extra BOM (U+FEFF) to files that start with one, as readers strip the first."""
    needs_escape = F.expr(_IS_FIRST_ROW_IN_FILE) & F.startswith(
        "value", F.lit(_BYTE_ORDER_MARK)
    )
    escaped = F.when(needs_escape, F.concat(F.lit(_BYTE_ORDER_MARK), "value"))
    return lines.filter("value IS NOT NULL").select(
        F.coalesce(escaped, "value").alias("value")
    )
