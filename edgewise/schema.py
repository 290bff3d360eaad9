"""Schema validation of column names and types, run before any data is read."""

from pyspark.sql import DataFrame

from edgewise.errors import SchemaError

ID_TYPES = ("bigint", "string")
NUMBER_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def require_columns(
    df: DataFrame, table_name: str, /, **types: str | tuple[str, ...]
) -> None:
    """Raise `SchemaError` unless each named column exists with one of its allowed types."""
    dtypes = dict(df.dtypes)
    errors = []
    for column, allowed in types.items():
        allowed = (allowed,) if isinstance(allowed, str) else allowed
        if column not in dtypes:
            errors.append(f"column {column} is missing")
        elif dtypes[column] not in allowed:
            errors.append(
                f"column {column} is {dtypes[column]}, not {' or '.join(allowed)}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def edge_id_type(edges: DataFrame) -> str:
    """Validate that ``src`` and ``dst`` share a supported id type, and return it."""
    require_columns(edges, "edges", src=ID_TYPES)
    id_type = dict(edges.dtypes)["src"]
    require_columns(edges, "edges", dst=id_type)
    return id_type


def other_columns(df: DataFrame, *keys: str) -> list[str]:
    """Return all column names except `keys`, in schema order."""
    return [column for column in df.columns if column not in keys]
