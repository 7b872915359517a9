"""Tests for the fixity audit on files on disk. All archives and corruption are synthetic."""

import gzip

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from riskloom.llm.fixity import TreeShape, audit_replicas, build_trees, compare_trees
from riskloom.llm.warc import read_replicas, split_records
from riskloom.sources.scratch import materialize
from tests.llm.corpora import create_df, with_conflicting_columns
from tests.support import collect_records

FILES_SCHEMA = "replica string, archive string, content binary"
TREE_SHAPE = TreeShape(range_bytes=256, fanout=3, root_level=4)


def make_record(index, body=None):
    body = b"page %d " % index * (index % 7) if body is None else body
    header = b"WARC/1.1\r\nWARC-Target-URI: urn:%d\r\nContent-Length: %d\r\n" % (
        index,
        len(body),
    )
    return header + b"\r\n" + body + b"\r\n\r\n"


RECORDS = [make_record(index) for index in range(60)]
ARCHIVE_BYTES = b"".join(RECORDS)


def get_record_offset(index):
    return sum(map(len, RECORDS[:index]))


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def collect_findings(report):
    findings_by_file = {}
    for row in collect_records(report):
        file_key = row["archive"], row["replica"]
        findings_by_file.setdefault(file_key, set()).add(
            (row["finding"], row["offset"])
        )
    return {
        key: findings
        for key, findings in findings_by_file.items()
        if findings != {("intact", None)}
    }


def test_reports_file_corruption_at_record_level(spark, tmp_path):
    members = [gzip.compress(record, mtime=0) for record in RECORDS]
    gzipped = b"".join(members)
    third_offset = len(members[0]) + len(members[1])
    replica_b_files = {
        "sound.warc": ARCHIVE_BYTES,
        "sub folder/body.warc": flip_bit(ARCHIVE_BYTES, get_record_offset(21) - 6),
        "header.warc": flip_bit(ARCHIVE_BYTES, get_record_offset(30)),
        "short.warc": ARCHIVE_BYTES[: get_record_offset(58) + 9],
        "gap.warc": b"".join(RECORDS[:57] + RECORDS[58:]),
        "zipped.warc.gz": flip_bit(gzipped, third_offset + 20),
        "gone.warc": None,
    }
    for name, content in replica_b_files.items():
        intact = gzipped if name.endswith(".gz") else ARCHIVE_BYTES
        for replica, replica_content in {
            "a": intact,
            "b": content,
            "c": intact,
        }.items():
            if replica_content is not None:
                (path := tmp_path / replica / name).parent.mkdir(
                    parents=True, exist_ok=True
                )
                path.write_bytes(replica_content)

    files = read_replicas(
        spark, {replica: str(tmp_path / replica) for replica in "abc"}
    )
    report = audit_replicas(files, ["a", "b", "c"], TREE_SHAPE)
    assert collect_findings(report) == {
        ("sub folder/body.warc", "b"): {
            ("lost", get_record_offset(20)),
            ("foreign", get_record_offset(20)),
        },
        ("header.warc", "b"): {
            ("lost", get_record_offset(30)),
            ("unreadable", get_record_offset(30)),
        },
        ("short.warc", "b"): {
            ("lost", get_record_offset(58)),
            ("unreadable", get_record_offset(58)),
            ("lost", get_record_offset(59)),
        },
        ("gap.warc", "b"): {
            ("lost", get_record_offset(57)),
            ("moved", get_record_offset(58)),
            ("moved", get_record_offset(59)),
        },
        ("zipped.warc.gz", "b"): {("lost", third_offset), ("unreadable", third_offset)},
        ("gone.warc", "b"): {("absent", None)},
    }
    assert report.filter("finding = 'intact'").count() == 15
    lost_record = report.filter(
        "archive = 'zipped.warc.gz' and finding = 'lost'"
    ).first()
    assert (lost_record.target_uri, lost_record.length) == ("urn:2", len(members[2]))


def test_traverses_only_mismatched_subtrees(spark):
    contents = {
        "a": ARCHIVE_BYTES,
        "b": flip_bit(ARCHIVE_BYTES, get_record_offset(4) - 6),
        "c": ARCHIVE_BYTES,
    }
    files = create_df(
        spark,
        [(replica, "x.warc", content) for replica, content in contents.items()],
        FILES_SCHEMA,
    )
    trees = materialize(build_trees(files, TREE_SHAPE))
    # Corrupt leaf digests in matching subtrees, so visiting any of them would produce a finding.
    is_pruned_leaf = (
        (col("level") == 0) & (col("node") >= 512) & (col("replica") == "c")
    )
    corrupted_trees = trees.withColumn(
        "digest", when(is_pruned_leaf, lit(b"?")).otherwise(col("digest"))
    )
    assert collect_findings(
        compare_trees(corrupted_trees, list(contents), TREE_SHAPE)
    ) == {
        ("x.warc", "b"): {
            ("lost", get_record_offset(3)),
            ("foreign", get_record_offset(3)),
        }
    }


def test_edge_case_rows_and_tied_vote(spark):
    duplicated = make_record(1) * 2
    large_record = make_record(2, b"WARC/1.1\r\n" * 500_000)
    rows = [(replica, "huge", large_record) for replica in "aab"]
    rows += [
        ("a", "empty", b""),
        ("b", "empty", b""),
        ("a", "null", b""),
        ("b", "null", None),
    ]
    rows += [("a", "twice", duplicated), ("b", "twice", make_record(1))]
    rows += [
        (None, "x", ARCHIVE_BYTES),
        ("a", None, ARCHIVE_BYTES),
        ("unlisted", "x", ARCHIVE_BYTES),
    ]
    report = audit_replicas(
        with_conflicting_columns(
            create_df(spark, rows, FILES_SCHEMA), "digest", "level"
        ),
        ["a", "b"],
    )
    assert report.count() == 8
    assert collect_findings(report) == {
        ("twice", "a"): {("disputed", len(make_record(1)))},
        ("null", "b"): {("absent", None)},
    }


def test_empty_input(spark):
    assert (
        collect_records(audit_replicas(create_df(spark, [], FILES_SCHEMA), ["a", "b"]))
        == []
    )


@pytest.mark.parametrize("is_gzipped", [False, True])
@given(
    parts=st.lists(
        st.one_of(st.sampled_from(RECORDS), st.binary(max_size=20)), max_size=8
    )
)
def test_records_cover_file_without_gaps_or_overlaps(is_gzipped, parts):
    valid_flags = [part in RECORDS for part in parts]
    chunks = [
        gzip.compress(part) if is_gzipped and is_valid else part
        for part, is_valid in zip(parts, valid_flags)
    ]
    content = b"".join(chunks)
    records = list(split_records(content, is_gzipped))
    assert (
        b"".join(content[record.offset : record.end] for record in records) == content
    )
    assert sum(record.is_readable for record in records) == sum(valid_flags)
