"""SQL configuration overrides scoped to a context manager or an isolated session."""

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

_lock = threading.Lock()

# Maps (session, key) to the original value followed by each active override, oldest first.
_layers: dict[tuple[SparkSession, str], dict[object, str | None]] = {}


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of `spark` plus `settings`, leaving `spark` unchanged."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if initial_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind `df` to another session of the same application, to plan it with that config."""
    if df.sparkSession is spark:
        return df
    view_name = f"edgewise_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings within the context.

    Contexts on different threads may overlap in any order. The most recent active override takes
    precedence, and the original values are restored when the last context exits.
    """
    with ExitStack() as overrides:
        for key, value in settings.items():
            overrides.enter_context(_override_setting(spark, key, value))
        yield


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _lock:
        original = spark.conf.get(key, None)
        spark.conf.set(key, value)
        layers = _layers.setdefault((spark, key), {None: original})
        layers[token] = value
    try:
        yield
    finally:
        with _lock:
            del layers[token]
            if len(layers) == 1:
                del _layers[spark, key]
            if (restored := next(reversed(layers.values()))) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, restored)
