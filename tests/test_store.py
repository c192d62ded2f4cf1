"""Tests for archive extraction, checksums and sync planning. The corrupt archives and manifests are synthetic."""

import gzip
import hashlib
import io
import json
import lzma
import tarfile
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from playmill.jobs import acquisition
from playmill.plans import store_audit
from playmill.queries import acquisition as queries
from playmill.sources.archives import read_archive_lines, unpack_archives
from playmill.sources.metadata_lines import read_metadata_lines
from playmill.sources.store import (
    DAILY_DUMPS_PREFIX,
    FULL_DUMPS_PREFIX,
    OBJECTS_SCHEMA,
    read_store,
)
from tests.builders import START, at_minute, make_tar_bytes, write_files, zstd_compress
from tests.comparison import assert_rows_equal


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(params=["folder", "table"])
def store_of(request, spark, tmp_path):
    """Return a factory that writes objects to a directory or to a Parquet table with a binary column."""

    def build_store(objects):
        if request.param == "folder":
            return write_files(tmp_path / "the store", objects)
        rows = [(key, len(content), START, content) for key, content in objects.items()]
        spark.createDataFrame(rows, OBJECTS_SCHEMA).write.parquet(
            str(tmp_path / "store.parquet")
        )
        return str(tmp_path / "store.parquet")

    return build_store


def test_extraction_is_all_or_nothing_per_archive(spark, store_of, tmp_path):
    members = [
        ("top/a", b"old"),
        ("top/link", None),
        ("top/empty", b""),
        ("top/a", b"new"),
        ("../../up.gz", b"out"),
    ]
    tar = make_tar_bytes(members)
    corrupt = {
        "none": b"",
        "page": b"<html>",
        "cut": zstd_compress(tar)[:-4],
        "short": zstd_compress(tar[:1100]),
        "text": zstd_compress(b"x" * 999),
    }
    archives = {
        f"{DAILY_DUMPS_PREFIX}{name}.tar.zst": content
        for name, content in {"good": zstd_compress(tar), **corrupt}.items()
    }
    store = store_of({**archives, f"{DAILY_DUMPS_PREFIX}left.tar.zst.tmp": b"?"})
    output = tmp_path / "out"

    assert_rows_equal(
        acquisition.extract_archives(spark, store, str(output)), [(1, 0, 5, 3)]
    )
    output_files = {
        str(path.relative_to(output / "files")): path
        for path in (output / "files").rglob("*")
        if path.is_file()
    }
    assert sorted(output_files) == [
        "_receipts/good.json",
        "good/%2E%2E/%2E%2E/up.gz",
        "good/top/a",
        "good/top/empty",
    ]
    assert [output_files[name].read_bytes() for name in sorted(output_files)[1:]] == [
        b"out",
        b"new",
        b"",
    ]
    manifest_df = (
        spark.read.parquet(str(output / "manifest"))
        .dropna()
        .select("member_path", "member_bytes", "sha256")
    )
    assert_rows_equal(
        manifest_df,
        [(path, len(content), sha256(content)) for path, content in members[2:]],
    )


def test_extraction_handles_conflicting_and_invalid_member_paths(spark, tmp_path):
    edge_case_paths = [
        "top/a",
        "top/a/b",
        "top/c/d",
        "top/c",
        f"top/{'é' * 150}",
        f"{'n' * 300}/x",
        "deep/" * 999 + "x",
        ".",
    ]
    members = [
        ("top/alias", b"old"),
        *((path, path.encode()) for path in [*edge_case_paths, "top/./alias"]),
    ]
    archives = {"odd": members, "good": [("f", b"f")]}
    store = write_files(
        tmp_path / "in",
        {
            f"{name}.tar.zst": zstd_compress(make_tar_bytes(entries))
            for name, entries in archives.items()
        },
    )
    rows = unpack_archives(
        read_store(spark, store), str(tmp_path / "out"), "", str
    ).collect()

    assert sorted(row.member_path for row in rows) == sorted(
        [*edge_case_paths, "top/./alias", "f"]
    )
    output_paths = [
        tmp_path / "out" / row.object_key.removesuffix(".tar.zst") / row.stored_path
        for row in rows
    ]
    assert [path.read_text() for path in output_paths] == [
        row.member_path for row in rows
    ]
    assert {
        path
        for path in tmp_path.glob("out/**/*")
        if path.is_file() and path.suffix != ".json"
    } == set(output_paths)


def test_read_store_balances_partitions_by_size(spark, tmp_path):
    n_tasks = spark.sparkContext.defaultParallelism
    large_files = {f"a/{i}": bytes(1_000_000) for i in range(2 * n_tasks)}
    objects_df = read_store(
        spark, write_files(tmp_path, large_files | {f"b/{i}": b"" for i in range(40)})
    )
    partition_sizes = (
        objects_df.groupBy(spark_partition_id())
        .agg(F.sum("size_bytes").alias("load"))
        .collect()
    )
    assert (
        len(partition_sizes) >= n_tasks
        and max(row.load for row in partition_sizes) <= 4_000_000
    )


def test_rerun_skips_completed_archives_and_retries_interrupted_ones(
    spark, store_of, tmp_path
):
    store = store_of(
        {
            f"{DAILY_DUMPS_PREFIX}{name}.tar.zst": zstd_compress(
                make_tar_bytes([("f", name.encode())])
            )
            for name in "abc"
        }
    )
    output = tmp_path / "out"
    assert_rows_equal(
        acquisition.extract_archives(spark, store, str(output), limit=2), [(2, 0, 0, 2)]
    )
    write_files(output / "files", {"_receipts/b.json": '[{"member', "b/f": ""})
    assert_rows_equal(
        acquisition.extract_archives(spark, store, str(output)), [(2, 1, 0, 3)]
    )
    assert (output / "files/b/f").read_bytes() == b"b"


def test_extract_year_filters_members_and_reports_skipped_archives(
    spark, store_of, tmp_path
):
    excluded_members = [
        ("top/listens/2024/12.listens", b"old"),
        ("listens/2025/1.listens", b"no top folder"),
    ]
    archives = {
        "both": zstd_compress(
            make_tar_bytes([*excluded_members, ("top/listens/2025/1.listens", b"new")])
        ),
        "old": zstd_compress(make_tar_bytes(excluded_members)),
        "bad": b"",
    }
    store = store_of(
        {
            f"{FULL_DUMPS_PREFIX}{name}.tar.zst": content
            for name, content in archives.items()
        }
    )
    report_df = acquisition.extract_year(spark, store, str(tmp_path / "out"), 2025)
    assert_rows_equal(
        report_df,
        [
            (f"{FULL_DUMPS_PREFIX}bad.tar.zst", "unreadable"),
            (f"{FULL_DUMPS_PREFIX}old.tar.zst", "nothing for 2025"),
        ],
    )
    assert [
        path.read_bytes() for path in tmp_path.glob("out/files-2025/**/*.listens")
    ] == [b"new"]
    assert (tmp_path / "out/files-2025/both/2025/1.listens").exists()


def test_reads_lines_from_all_supported_tar_formats(spark, store_of):
    tar = make_tar_bytes([("f", b"one\r\n\ntw\xff")])
    archives = {
        "a.tar": tar,
        "a.tar.gz": gzip.compress(tar),
        "a.tar.xz": lzma.compress(tar),
        "a.tar.zst": zstd_compress(tar),
    }
    truncated = {f"cut/{key}": content[:60] for key, content in archives.items()}
    rows = read_archive_lines(
        read_store(spark, store_of(archives | truncated))
    ).collect()
    assert {row.object_key for row in rows if row.readable is False} == set(truncated)
    lines = [
        (row.object_key, row.line_no, row.line) for row in rows if row.line is not None
    ]
    assert_rows_equal(
        lines,
        [
            (key, *line)
            for key in archives
            for line in enumerate(["one\r", "", "tw�"], 1)
        ],
    )


def test_reads_metadata_lines_from_stored_archives(spark, tmp_path):
    line = json.dumps({"id": "a", "name": "Ana"})
    archive = lzma.compress(make_tar_bytes([("dump/artist", line.encode())]))
    root = write_files(
        tmp_path, {"raw/metadata/20260103-001001/artist.tar.xz": archive}
    )
    assert_rows_equal(
        read_metadata_lines(spark, root), [("artist", date(2026, 1, 3), 1, line)]
    )


def test_checksum_verification_uses_first_line_containing_filename(
    spark, store_of, tmp_path
):
    digest = sha256(b"data")
    lines = [
        f" {digest} *good.tar.xz\r",
        "0 good.tar.xz",
        f"{digest.upper()}  loud.tar.xz",
        "1 my-part.tar.xz.old",
    ]
    objects = {
        f"raw/metadata/1/{name}.tar.xz": b"data"
        for name in ("good", "loud", "part", "other")
    }
    objects |= {
        "raw/metadata/1/SHA256SUMS": "\n".join(lines).encode() + b"\xff",
        "raw/metadata/2/good.tar.xz": b"data",
    }
    assert_rows_equal(
        acquisition.verify_checksums(spark, store_of(objects), str(tmp_path)),
        [(1, 2, 1, 1, False)],
    )
    statuses_df = spark.read.parquet(str(tmp_path / "checksums")).select(
        "expected_sha256", "status"
    )
    expected = [
        (digest, "valid"),
        (digest.upper(), "invalid"),
        ("1", "invalid"),
        (None, "unlisted"),
        (None, "unchecked"),
    ]
    assert_rows_equal(statuses_df, expected)


def test_inventory_includes_empty_prefixes_and_rounds_half_up(spark):
    objects_df = spark.createDataFrame(
        [("a/x/y", 1_005_000_000), ("a/z", 0), ("ab/", 9)],
        "object_key string, size_bytes long",
    )
    assert_rows_equal(
        store_audit.build_inventory(objects_df, ["a/", "b/"]),
        [("a/", 2, 1_005_000_000, 1.01), ("b/", 0, 0, 0.0)],
    )


def test_plan_sync_supports_limit_and_dry_run(spark, store_of, tmp_path):
    html = "".join(
        f'<a href="music-dump-{serial}-1-1-incremental/">'
        for serial in (9, 10, 2, 3, 3)
    )
    pages_path = str(tmp_path / "pages")
    output = tmp_path / "out"
    schema = "fetch_id long, url string, fetched_at timestamp_ntz, html string"
    spark.createDataFrame(
        [
            (1, "new//", at_minute(1), html),
            (2, "old", at_minute(0), html),
            (3, "x", at_minute(2), None),
        ],
        schema,
    ).write.parquet(pages_path)
    format_name = "music-listens-dump-{}-1-1-incremental.tar.zst".format
    store = store_of({DAILY_DUMPS_PREFIX + format_name(2): b""})

    plan_df = acquisition.plan_sync(
        spark, pages_path, store, str(output), limit=1, dry_run=True
    )
    assert_rows_equal(
        plan_df,
        [(format_name(3), f"new/music-dump-3-1-1-incremental/{format_name(3)}", 1)],
    )
    assert not output.exists()
    assert_rows_equal(
        acquisition.plan_sync(spark, pages_path, store, str(output)), [(4, 1, 2)]
    )


def extract_archives_in_memory(data_dir, prefix):
    """Map each archive key to its file contents by path, or to ``None`` if the archive is unreadable."""
    archives = {}
    for row in pq.read_table(f"{data_dir}/store_objects.parquet").to_pylist():
        if row["object_key"].startswith(prefix) and row["object_key"].endswith(
            ".tar.zst"
        ):
            try:
                tar_bytes = pa.CompressedInputStream(
                    pa.BufferReader(row["object_bytes"]), "zstd"
                ).read()
                with tarfile.open(fileobj=io.BytesIO(tar_bytes)) as tar:
                    archives[row["object_key"]] = {
                        member.name: tar.extractfile(member).read()
                        for member in tar
                        if member.isreg()
                    }
            except (OSError, tarfile.TarError):
                archives[row["object_key"]] = None
    return archives


def test_daily_dump_extraction_matches_in_memory_reference(spark, small_tables):
    expected = []
    for key, members in extract_archives_in_memory(
        small_tables, DAILY_DUMPS_PREFIX
    ).items():
        extracted = [
            (key, path, "extracted", len(content), sha256(content))
            for path, content in (members or {}).items()
        ]
        expected += (
            [(key, None, "failed", None, None)] if members is None else extracted
        )
    assert_rows_equal(queries.extract_dump_archives(spark, small_tables), expected)


def test_year_extraction_matches_in_memory_reference(spark, small_tables):
    expected = [
        (key, path, "/".join(path.split("/")[2:]), len(content), sha256(content))
        for key, members in extract_archives_in_memory(
            small_tables, FULL_DUMPS_PREFIX
        ).items()
        for path, content in (members or {}).items()
        if "/listens/2025/" in path
    ]
    assert_rows_equal(queries.extract_year_folder(spark, small_tables), expected)
