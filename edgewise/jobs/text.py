"""Jobs that read and write text files."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.jobs.inputs import WITH_ACCOUNTS, load_link_graph
from edgewise.jobs.similarity import simrank_select
from edgewise.operators import simrank, words
from edgewise.operators.degrees import in_degrees
from edgewise.operators.neighbors import adjacency_lists
from edgewise.plans.scratch import new_scratch_path, store
from edgewise.sources import adjacency
from edgewise.sources.folders import Folder
from edgewise.sources.tables import ADJACENCY_LINES, DOCUMENTS, TEXT_LINES
from edgewise.sources.text import read_lines, write_lines, write_tuples


def _export_text_files(lines: DataFrame) -> str:
    """Write the ``value`` column as scratch text files for a file-based job; return the path."""
    path = new_scratch_path(lines.sparkSession, "text")
    write_lines(lines, path)
    return path


def _split_lines_sql(table: str, column: str) -> str:
    """Build SQL that splits a column into lines, as if each value were written followed by LF."""
    return rf"""
    SELECT unnest(regexp_split_to_array({column} || chr(10), '\r\n|\r|\n')[:-2]) AS value
    FROM {table}"""


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as text files and read them back as one row per line."""
    return read_lines(
        spark, _export_text_files(DOCUMENTS.read(spark, data_dir).toDF("value"))
    )


TEXT_SCAN_SQL = _split_lines_sql("documents", "text")


def text_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the in-degrees as ``(id,n)`` lines to a new directory, and return the lines."""
    path = output or new_scratch_path(spark, "in-degrees")
    write_tuples(in_degrees(load_link_graph(spark, data_dir)), "id", "degree", path)
    return read_lines(spark, path)


TEXT_SINK_SQL = f"""{WITH_ACCOUNTS}
SELECT concat('(', dst, ',', count(*), ')') AS value FROM edges GROUP BY dst"""


def word_count_files(spark: SparkSession, text_dir: str, output: str) -> DataFrame:
    """Count the words in text files and write ``(word,count)`` lines to a new directory."""
    Folder(spark, output).require_absent()
    counts = store(words.word_count(read_lines(spark, text_dir))).rows
    write_tuples(counts, "word", "count", output)
    return counts


def word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the text lines to files, count their words and write the counts as text."""
    text_dir = _export_text_files(TEXT_LINES.read(spark, data_dir))
    return word_count_files(
        spark, text_dir, output or new_scratch_path(spark, "word-counts")
    )


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (
    SELECT unnest(string_split(regexp_replace(value, ' +$', ''), ' ')) AS word
    FROM ({_split_lines_sql("text_lines", "value")}) WHERE NOT regexp_full_match(value, ' +'))
GROUP BY word"""


def _parse_adjacency_sql(lines: str) -> str:
    """Build SQL that adds ``status``, ``head`` and ``entries`` to adjacency-list lines."""
    return f"""
    SELECT *, split_part(value, ':', 1) AS head,
           CASE WHEN NOT contains(value, ':') THEN 'no_colon'
                WHEN split_part(value, ':', 2) = '' THEN 'no_list' ELSE 'ok' END AS status,
           coalesce(string_split(nullif(rtrim(split_part(value, ':', 2), ','), ''), ','), [])
               AS entries
    FROM {lines}"""


WITH_LISTS = f"""
WITH RECURSIVE
lines AS ({_split_lines_sql("adjacency_lines", "value")}),
lists AS ({_parse_adjacency_sql("lines")} WHERE status = 'ok'),
entries AS (SELECT head AS src, unnest(entries) AS dst FROM lists)"""


def adjacency_scan_files(
    spark: SparkSession, text_dir: str, output: str, on_malformed: str = "skip"
) -> DataFrame:
    """Load adjacency-list files into ``edges`` under a new directory, and return that table.

    Malformed lines go to ``<output>/rejected``, and fail the job if `on_malformed` is "fail".
    """
    Folder(spark, output).require_absent()
    lists = adjacency.read_adjacency(
        spark, text_dir, on_malformed, f"{output}/rejected"
    )
    adjacency.adjacency_edges(lists).write.parquet(f"{output}/edges")
    return spark.read.parquet(f"{output}/edges")


def adjacency_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the adjacency lines to files and load them into an edge table with string ids."""
    text_dir = _export_text_files(ADJACENCY_LINES.read(spark, data_dir))
    return adjacency_scan_files(
        spark, text_dir, output or new_scratch_path(spark, "adjacency")
    )


ADJACENCY_SCAN_SQL = f"{WITH_LISTS} SELECT * FROM entries"


def adjacency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed adjacency lines, duplicate source ids and references to unknown vertices."""
    return adjacency.audit_lines(ADJACENCY_LINES.read(spark, data_dir, "line_id"))


ADJACENCY_AUDIT_SQL = f"""
WITH parsed AS ({_parse_adjacency_sql("adjacency_lines")}),
lists AS (SELECT * FROM parsed WHERE status = 'ok'),
unknown AS (
    SELECT line_id, count(*) AS unknown_entries
    FROM (SELECT line_id, unnest(entries) AS head FROM lists) e ANTI JOIN lists USING (head)
    GROUP BY line_id)
SELECT line_id, status, head, len(entries) AS entries,
       coalesce(unknown_entries, 0) AS unknown_entries,
       count(*) OVER (PARTITION BY head) > 1 AS repeated_head
FROM lists LEFT JOIN unknown USING (line_id)
UNION ALL
SELECT line_id, status, NULL, NULL, NULL, NULL FROM parsed WHERE status <> 'ok'"""


def adjacency_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the distinct edges as adjacency-list files, and return the lines."""
    path = output or new_scratch_path(spark, "adjacency")
    adjacency.write_adjacency(
        adjacency_lists(load_link_graph(spark, data_dir).merge_edges()), path
    )
    return read_lines(spark, path)


ADJACENCY_EXPORT_SQL = f"""{WITH_ACCOUNTS}
SELECT src || ':' || string_agg(dst::VARCHAR, ',' ORDER BY dst) AS value FROM edges GROUP BY src"""


def simrank_adjacency_files(
    spark: SparkSession, text_dir: str, output: str, on_malformed: str = "skip"
) -> DataFrame:
    """Compute SimRank over adjacency-list files, and write ``(a_b,score)`` lines.

    Results go to ``scores`` under a new directory. Malformed lines go to ``<output>/rejected``,
    and fail the job if `on_malformed` is "fail".
    """
    Folder(spark, output).require_absent()
    lists = adjacency.read_adjacency(
        spark, text_dir, on_malformed, f"{output}/rejected"
    )
    scores = store(simrank.simrank_adjacency(lists)).rows
    pair_scores = scores.selectExpr("concat(a, '_', b) AS pair", "score")
    write_tuples(pair_scores, "pair", "score", f"{output}/scores")
    return scores


def simrank_adjacency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the adjacency lines to files, compute SimRank and write the scores as text."""
    text_dir = _export_text_files(ADJACENCY_LINES.read(spark, data_dir))
    return simrank_adjacency_files(
        spark, text_dir, output or new_scratch_path(spark, "simrank")
    )


SIMRANK_ADJACENCY_SQL = f"""{WITH_LISTS},
vertices AS (SELECT head AS id, sum(len(entries)) AS length FROM lists GROUP BY head),
weights AS (
    SELECT src, dst, coalesce(count(*) / nullif(length, 0), 0) AS weight
    FROM entries JOIN vertices ON id = dst GROUP BY src, dst, length),
{simrank_select()}"""
