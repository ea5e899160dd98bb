"""Tests for WARC fixity checks. All records and their corruption are synthetic."""

import gzip

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteolake.llm.fixity import RECORD_LEVEL, audit, build_trees, replica_roots
from meteolake.llm.warc import iter_extents, read_replicas
from tests.llm.support import sort_rows, values
from tests.support import make_df

FILES_SCHEMA = "replica string, archive string, content binary"


def record(name, body=b"x" * 30_000):
    header = (
        f"WARC/1.0\r\nWARC-Record-ID: {name}\r\nContent-Length: {len(body)}\r\n\r\n"
    )
    return header.encode() + body + b"\r\n\r\n"


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 4]) + content[offset + 1 :]


@given(
    st.lists(st.binary(max_size=20)),
    st.binary(max_size=9),
    st.integers(0, 400),
    st.booleans(),
)
def test_extents_cover_every_byte_once(bodies, noise, offset, gzipped):
    encode = gzip.compress if gzipped else bytes
    intact = b"".join(
        encode(record("r", body + record("inner", b""))) for body in bodies
    )
    assert [extent.record_id for extent in iter_extents(intact, gzipped)] == [
        "r"
    ] * len(bodies)
    content = intact[:offset] + noise + intact[offset + 3 :]
    covered = [
        n
        for e in iter_extents(content, gzipped)
        for n in range(e.offset, e.offset + e.length)
    ]
    assert covered == list(range(len(content)))


def test_audit_locates_every_corruption_type_in_files(spark, tmp_path):
    a, b, c, d = map(record, "abcd")
    large = record("large", bytes(9_000_000))
    members = [gzip.compress(r) for r in (a, b, c)]
    files = {
        "intact.warc": (a + b + c, a + b + c),
        "2024/altered.warc": (large + b + c, large + flip_bit(b, 200) + c),
        "shifted.warc": (a + b + c, a + c),
        "cut.warc": (a + b, a + b[:100]),
        "longer.warc": (a + b + c, a + b + c + d),
        "lost.warc": (a, None),
        "zipped.warc.gz": (
            b"".join(members),
            members[0] + flip_bit(members[1], 40) + members[2],
        ),
    }
    replica_dirs = {"home": tmp_path / "at home", "away": tmp_path / "away"}
    for name, contents in files.items():
        for replica_dir, content in zip(replica_dirs.values(), contents):
            if content:
                (replica_dir / name).parent.mkdir(parents=True, exist_ok=True)
                (replica_dir / name).write_bytes(content)
    trees_df = build_trees(
        read_replicas(spark, {name: str(path) for name, path in replica_dirs.items()})
    )
    columns = "archive", "record_id", "problem", "expected_offset", "found_offset"
    assert values(audit(trees_df, "home", "away"), *columns) == sort_rows(
        [
            ("2024/altered.warc", "b", "altered", len(large), len(large)),
            ("shifted.warc", "b", "missing", len(a), None),
            ("shifted.warc", "c", "moved", 2 * len(a), len(a)),
            ("cut.warc", "b", "missing", len(a), None),
            ("cut.warc", None, "unreadable", None, len(a)),
            ("longer.warc", "d", "unexpected", None, 3 * len(a)),
            ("lost.warc", "a", "missing", 0, None),
            ("zipped.warc.gz", "b", "missing", len(members[0]), None),
            ("zipped.warc.gz", None, "unreadable", None, len(members[0])),
        ]
    )


def test_audit_skips_subtrees_with_matching_digests(spark):
    rows = [(replica, "same", record("a")) for replica in "pq"] + [
        ("p", "only", record("b"))
    ]
    trees_df = build_trees(make_df(spark, FILES_SCHEMA, rows))
    is_record = F.col("level") == RECORD_LEVEL
    tampered_df = trees_df.withColumn(
        "sha256", F.when(is_record, F.concat("replica", "sha256"))
    )
    assert values(audit(tampered_df, "p", "q"), "archive", "problem") == [
        ("only", "missing")
    ]


def test_equivalent_replicas_match_despite_edge_case_files(spark):
    shared_files = [
        (None, record("a") * 2),
        ("junk", b"no record"),
        ("twice", record("b")),
    ]
    rows = [(replica, *file) for replica in ("p", None) for file in shared_files]
    rows += [("p", "twice", record("b")), ("p", "null", None), (None, "empty", b"")]
    trees_df = build_trees(
        make_df(spark, FILES_SCHEMA, rows).withColumn("level", F.lit("given"))
    )
    [(_, root), (_, other_root)] = values(replica_roots(trees_df), "replica", "root")
    assert root == other_root and len(root) == 64
    assert audit(trees_df, "p", "").count() == 0
    assert values(audit(trees_df, "p", "absent"), "problem") == [("missing",)] * 4


def test_handles_empty_input(spark):
    assert audit(build_trees(make_df(spark, FILES_SCHEMA, [])), "p", "q").count() == 0
