"""Tests for WARC I/O and fixity checks. All pages and archive corruption are synthetic."""

import gzip
import hashlib
import tracemalloc
from collections import Counter
from datetime import UTC, datetime
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from edgewise.llm.fixity import MerkleForest, audit_replicas
from edgewise.llm.warc import (
    list_archives,
    open_archive,
    read_archives,
    iter_record_bytes,
    split_records,
    write_archives,
)
from tests.helpers import table
from tests.llm.corpora import collect_multiset, random_text

FILES_SCHEMA = "replica string, archive string, content binary"


def make_warc_record(record_id, block):
    header = b"WARC/1.1\r\nWARC-Record-ID: <%d>\r\nContent-Length: %d\r\n\r\n"
    return header % (record_id, len(block)) + block + b"\r\n\r\n"


RECORDS = [
    make_warc_record(record_id, random_text(record_id, 700).encode())
    for record_id in range(450)
]
OFFSETS = [0, *accumulate(map(len, RECORDS))]
VALID_ARCHIVE = b"".join(RECORDS)


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def write_sparse_archive(path, num_zeros, suffix):
    """Write a sparse, zero-filled record followed by `suffix`, and return the suffix's offset."""
    path.parent.mkdir(exist_ok=True)
    with path.open("wb") as file:
        file.write(
            b"WARC/1.1\r\nWARC-Record-ID: <zeros>\r\nContent-Length: %d\r\n\r\n"
            % num_zeros
        )
        file.seek(file.tell() + num_zeros)
        file.write(b"\r\n\r\n" + suffix)
        return file.tell() - len(suffix)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_records_are_framed_by_length(pack):
    records = [
        pack(make_warc_record(n, block))
        for n, block in enumerate([b"", RECORDS[0], bytes(70_000)])
    ]
    offsets = [0, *accumulate(map(len, records))]
    expected = [(offsets[n], len(records[n]), f"<{n}>") for n in range(3)]
    assert list(split_records(b"".join(records))) == expected


@given(
    st.sampled_from([bytes, gzip.compress]), st.integers(0, 59), st.binary(max_size=9)
)
def test_corruption_does_not_drop_bytes_or_later_records(pack, offset, junk):
    first = pack(make_warc_record(1, b"some text"))
    second = pack(make_warc_record(2, b"more"))
    content = first[:offset] + junk + first[offset + 1 :] + second
    records = list(split_records(content))
    offsets, lengths, _ = zip(*records)
    assert [0, *accumulate(lengths)] == [*offsets, len(content)]
    assert records[-1] == (len(content) - len(second), len(second), "<2>")


@pytest.mark.parametrize("junk", [*range(8180, 8206), 30_000])
def test_parser_resyncs_after_junk_of_any_length(junk):
    actual = list(split_records(b"?" * junk + RECORDS[0]))
    assert actual == [(0, junk, None), (junk, len(RECORDS[0]), "<0>")]


def test_reads_file_with_long_header_and_invalid_content_length(tmp_path):
    long_header = RECORDS[0].replace(
        b"\r\n", b"\r\nNote: " + b"x" * 20_000 + b"\r\n", 1
    )
    bad_length = make_warc_record(1, b"").replace(b"Length: 0", b"Length: " + b"9" * 18)
    (tmp_path / "x").write_bytes(long_header + bad_length + RECORDS[2])
    with open_archive(f"file:{tmp_path}/x") as file:
        actual = [(length, record_id) for _, length, record_id in split_records(file)]
    assert actual == [
        (len(long_header), "<0>"),
        (len(bad_length), None),
        (len(RECORDS[2]), "<2>"),
    ]


def test_reads_large_record_with_bounded_memory(tmp_path):
    size = write_sparse_archive(tmp_path / "x", 200_000_000, b"")
    tracemalloc.start()
    with open_archive(f"file://{tmp_path}/x") as file:
        bytes_read = sum(
            len(chunk)
            for record in split_records(file)
            for chunk in iter_record_bytes(file, record)
        )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == size and peak < 40_000_000


def test_locates_corruption_beyond_two_gigabytes(spark, tmp_path):
    for replica, suffix in zip("ab", (RECORDS[0], flip_bit(RECORDS[0], 99))):
        offset = write_sparse_archive(tmp_path / replica / "x.warc", 1 << 31, suffix)
    files_df = list_archives(
        spark, {replica: str(tmp_path / replica) for replica in "ab"}
    )
    findings_df = audit_replicas(files_df, "ab").select(
        "replica", "offset", "record_id"
    )
    assert collect_multiset(findings_df) == Counter(
        [("a", offset, "<0>"), ("b", offset, "<0>")]
    )


def test_streamed_and_in_memory_files_have_same_merkle_roots(spark, tmp_path):
    archive_dir = tmp_path / "50%25 é #1"
    archive_dir.mkdir()
    (archive_dir / "plain.warc").write_bytes(flip_bit(VALID_ARCHIVE, OFFSETS[7]))
    (archive_dir / "many.warc.gz").write_bytes(
        gzip.compress(make_warc_record(0, b"")) * 10_001
    )
    paths_df, contents_df = (
        load(spark, {"a": str(archive_dir)}) for load in (list_archives, read_archives)
    )
    streamed = MerkleForest.build(paths_df.selectExpr("*", "1 AS content"))
    in_memory = MerkleForest.build(contents_df.selectExpr("*", "'elsewhere' AS path"))
    assert streamed.levels[0].count() == len(RECORDS) + 10_001
    assert collect_multiset(streamed.roots()) == collect_multiset(in_memory.roots())


def test_locates_each_corruption_type(spark):
    altered = flip_bit(flip_bit(VALID_ARCHIVE, OFFSETS[3] + 99), OFFSETS[440] + 1)
    files = [
        (replica, name, VALID_ARCHIVE)
        for replica in "ab"
        for name in ("bits", "gap", "sound")
    ]
    files += [
        ("c", "bits", altered),
        ("c", "gap", VALID_ARCHIVE.replace(RECORDS[447], b"")),
    ]
    files += [
        ("c", "sound", VALID_ARCHIVE),
        ("c", "sound", VALID_ARCHIVE),
        ("other", "sound", b""),
    ]
    files += [("a", "lost", RECORDS[0]), ("b", "lost", None), ("c", "lost", RECORDS[0])]
    files += [("a", "stray", b""), (None, "stray", b""), ("b", None, b"")]
    files += [("a", "torn", RECORDS[0]), ("b", "torn", RECORDS[1])]
    findings_df = audit_replicas(
        table(spark, files, FILES_SCHEMA).selectExpr("*", "1 node", "2 digest"), "abc"
    )

    assert collect_multiset(
        findings_df.select("archive", "replica", "offset", "record_id", "finding")
    ) == Counter(
        [
            ("bits", "c", OFFSETS[3], "<3>", "altered"),
            ("bits", "c", OFFSETS[440], "<440>", "altered"),
            ("gap", "c", OFFSETS[447], "<447>", "altered"),
            ("gap", "c", OFFSETS[448], "<448>", "missing"),
            ("gap", "c", OFFSETS[449] - len(RECORDS[447]), "<449>", "moved"),
            ("lost", "b", 0, "<0>", "missing"),
            ("stray", "a", 0, None, "unexpected"),
            ("torn", "a", 0, "<0>", "disputed"),
            ("torn", "b", 0, "<1>", "disputed"),
            ("torn", "c", 0, None, "disputed"),
        ]
    )


def test_traverses_only_mismatched_subtree(spark):
    files = [
        ("a", "x", VALID_ARCHIVE),
        ("b", "x", VALID_ARCHIVE),
        ("c", "x", flip_bit(VALID_ARCHIVE, OFFSETS[200] + 99)),
    ]
    forest = MerkleForest.build(table(spark, files, FILES_SCHEMA))
    roots = dict(forest.roots().select("replica", "digest").collect())
    assert roots["a"] == roots["b"] != roots["c"]
    subtree_offsets = {
        offset for offset in OFFSETS if offset >> 16 == OFFSETS[200] >> 16
    }
    assert {
        leaf.node for leaf in forest.disagreements("abc").collect()
    } == subtree_offsets
    assert forest.disagreements("ab").isEmpty()


def test_empty_input_returns_no_findings(spark):
    assert audit_replicas(table(spark, [], FILES_SCHEMA), "ab").collect() == []


def test_archive_round_trip_preserves_pages(spark, tmp_path):
    pages = [(1, "http://example.com/a\r\nContent-Length: 1", "é\r\n\r\nWARC/1.1\r\n")]
    pages += [
        (None, None, None),
        (2, "", ""),
        (2, "", ""),
        (3, "u", random_text(3, 200_000)),
    ]
    archive_dir = tmp_path / "with space"
    pages_df = table(spark, pages, "page_id bigint, url string, html string").coalesce(
        1
    )
    write_archives(
        pages_df, str(archive_dir), datetime(2024, 1, 1, tzinfo=UTC), records_per_file=2
    )

    files = read_archives(spark, {"only": str(archive_dir)}).collect()
    assert {file.archive for file in files} == {
        path.name for path in archive_dir.glob("part-*")
    }
    blocks = []
    for content in (bytes(file.content) for file in files):
        for offset, length, record_id in split_records(content):
            header, block = content[offset : offset + length - 4].split(b"\r\n\r\n", 1)
            assert record_id and hashlib.sha256(block).hexdigest().encode() in header
            blocks.append(block.decode())
    assert len(files) == 3
    assert sorted(blocks) == sorted(html or "" for *_, html in pages)
