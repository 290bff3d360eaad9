from collections import Counter

import pytest
from pyspark.sql import functions as F

from edgewise import MalformedLineError
from edgewise.functions.text import words
from edgewise.jobs import text as jobs
from edgewise.sources.adjacency import parse_lines
from edgewise.sources.text import read_lines
from tests.helpers import as_dict, read_file_lines, read_edge_pairs, rows, table


@pytest.fixture
def folder_with(tmp_path):
    def write_input(text):
        (tmp_path / "input").mkdir()
        (tmp_path / "input" / "lines.txt").write_bytes(text.encode())
        return str(tmp_path / "input")

    return write_input


def test_words_are_split_on_spaces_only(spark):
    expected = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "": [""],
        "  ": [],
        "a\tb\t": ["a\tb\t"],
    }
    lines_df = table(spark, [(line,) for line in expected], "value string")
    assert as_dict(lines_df.select("value", words(F.col("value")))) == expected


def test_adjacency_lines_are_parsed_verbatim(spark):
    expected = [
        ("", "no_colon", None, None),
        (" A:b, c", "ok", " A", ["b", " c"]),
        (":a", "ok", "", ["a"]),
        ("a", "no_colon", None, None),
        ("a:", "no_list", None, None),
        ("a:,,", "ok", "a", []),
        ("a:,b,,c,,", "ok", "a", ["", "b", "", "c"]),
        ("a::b", "no_list", None, None),
        ("a:b,b:c", "ok", "a", ["b", "b"]),
    ]
    lines_df = table(spark, [row[:1] for row in expected], "value string")
    assert rows(parse_lines(lines_df)) == expected


def test_read_lines_splits_only_on_lf_cr_and_crlf(spark, folder_with):
    lines_df = read_lines(spark, folder_with("a\rb\r\n\nc\u2028d\x0be\n"))
    assert rows(lines_df) == [("",), ("a",), ("b",), ("c\u2028d\x0be",)]


def test_word_counts_are_written_without_quoting(spark, tmp_path, folder_with):
    counts_df = jobs.word_count_files(
        spark, folder_with('a,b "c" a,b\n\n'), f"{tmp_path}/out"
    )
    assert as_dict(counts_df) == {"a,b": 2, '"c"': 1, "": 1}
    assert read_file_lines(tmp_path / "out") == ['("c",1)', "(,1)", "(a,b,2)"]


@pytest.mark.parametrize(
    "job", [jobs.text_sink, jobs.word_count, jobs.adjacency_export]
)
def test_existing_output_folder_is_not_overwritten(spark, odd_dir, tmp_path, job):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(FileExistsError):
        job(spark, odd_dir, output=str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["keep"]


def test_malformed_lines_are_written_to_rejected_output(spark, tmp_path, folder_with):
    edges_df = jobs.adjacency_scan_files(
        spark, folder_with("a:b,b\nc\nd:\n"), f"{tmp_path}/out"
    )
    assert Counter(rows(edges_df)) == {("a", "b"): 2}
    assert read_file_lines(tmp_path / "out" / "rejected") == ["c", "d:"]


@pytest.mark.parametrize(
    "job", [jobs.adjacency_scan_files, jobs.simrank_adjacency_files]
)
def test_malformed_lines_raise_in_fail_mode(spark, tmp_path, folder_with, job):
    with pytest.raises(MalformedLineError, match="no_list: 'd:'"):
        job(spark, folder_with("a:b\nd:\n"), f"{tmp_path}/out", on_malformed="fail")


def test_adjacency_export_round_trips(spark, odd_dir, tmp_path):
    jobs.adjacency_export(spark, odd_dir, f"{tmp_path}/lists")
    edges_df = jobs.adjacency_scan_files(
        spark, f"{tmp_path}/lists", f"{tmp_path}/out", "fail"
    )
    assert rows(edges_df.selectExpr("bigint(src)", "bigint(dst)")) == sorted(
        read_edge_pairs(odd_dir)
    )


def test_simrank_scores_are_written_as_text(spark, tmp_path, folder_with):
    jobs.simrank_adjacency_files(
        spark, folder_with("a_1:a_1,b\nb:x\n#\n"), f"{tmp_path}/out"
    )
    assert read_file_lines(tmp_path / "out" / "scores") == [
        "(a_1_a_1,1.0)",
        "(a_1_b,0.4)",
        "(b_a_1,0.4)",
        "(b_b,1.0)",
    ]
    assert read_file_lines(tmp_path / "out" / "rejected") == ["#"]
