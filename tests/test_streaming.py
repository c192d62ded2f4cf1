"""Tests for streaming and batch parity across restarts, late data and replays. All input is synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playmill.jobs import streams
from playmill.plans import dumps, library, listens
from playmill.plans.festival_index import WRITES_SCHEMA, FestivalIndex
from playmill.scratch import get_scratch_root
from playmill.sources import files
from playmill.sources.batch_store import BatchStore
from playmill.sources.dump_lines import DUMP_LINES_SCHEMA
from playmill.sources.store import DAILY_DUMPS_PREFIX
from playmill.streaming import listens as listen_streams
from playmill.streaming.library import read_likes, read_playlists
from playmill.streaming.listens import open_archive_store, open_play_count_store
from tests.builders import (
    at_minute,
    generate_library_events,
    make_listen_line,
    make_tar_bytes,
    write_files,
    zstd_compress,
)
from tests.comparison import assert_rows_equal


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def append_to_inbox(spark, inbox, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)


def build_dump_lines(dump_name, epoch_seconds):
    lines = [
        make_listen_line("ana", "Tide", epoch_seconds),
        "broken",
        make_listen_line("ana", "Tide", None),
        make_listen_line(dump_name, "Ebb", 5),
    ]
    return [
        (dump_name, path, line_no, line)
        for path in ("listens.json", "notes.txt")
        for line_no, line in enumerate(lines, 1)
    ]


def test_restart_ingests_only_new_files_including_late_data(spark, inbox, output):
    assert streams.stream_listens(spark, inbox, output).first().n_listens == 0
    for dump_name, epoch_seconds in [("b", 2_000_000_000), ("a", 0)]:
        append_to_inbox(
            spark, inbox, build_dump_lines(dump_name, epoch_seconds), DUMP_LINES_SCHEMA
        )
        streams.stream_listens(spark, inbox, output)
    assert streams.stream_listens(spark, inbox, output).first().n_listens == 6
    assert_rows_equal(
        spark.read.parquet(f"{output}/listens"),
        dumps.dump_listens(spark.read.parquet(inbox)),
    )


def test_raw_mode_streams_extracted_files(spark, tmp_path, inbox, output):
    for dump_name in ("b", "a"):
        write_files(
            tmp_path / "inbox",
            {
                f"{dump_name}/2025/listens.jsonl": f"broken\n{make_listen_line('ana', 'Tide')}\n"
            },
        )
        streams.stream_listens(spark, inbox, output, raw=True)
    ingested_df = spark.read.parquet(f"{output}/listens").select(
        "dump_name", "member_path", "line_no"
    )
    assert_rows_equal(
        ingested_df, [(dump_name, "2025/listens.jsonl", 2) for dump_name in "ab"]
    )


def write_unpacked_dumps(spark, directory, dump_names):
    """Write a long listen file, a short one and a notes file per dump, and return their lines as a DataFrame."""
    long_file_lines = [
        make_listen_line(f"zoé{i % 3}", "Marée", i) if i % 7 else ""
        for i in range(1, 40)
    ]
    members = {
        "a b/listens.jsonl": long_file_lines,
        "listens.json": [make_listen_line("bo", "Ebb", 5)],
        "notes.txt": long_file_lines,
    }
    contents = {
        (dump_name, member): lines
        for dump_name in dump_names
        for member, lines in members.items()
    }
    write_files(
        directory, {"/".join(key): "\n".join(lines) for key, lines in contents.items()}
    )
    rows = [
        (*key, line_no, line)
        for key, lines in contents.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return spark.createDataFrame(rows, DUMP_LINES_SCHEMA)


def test_byte_range_ingestion_is_exactly_once_after_crash(
    spark, tmp_path, inbox, output, monkeypatch
):
    assert streams.stream_listens(spark, inbox, output, raw=True).first().n_listens == 0
    lines_df = write_unpacked_dumps(spark, tmp_path / "inbox", "ab")
    original_write_table = listen_streams.write_table

    def write_and_crash(*args):
        original_write_table(*args)
        raise RuntimeError("lost before the stream recorded the batch")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before"
    ):
        patch.setattr(listen_streams, "write_table", write_and_crash)
        streams.stream_listens(
            spark, inbox, output, files_per_batch=4, raw=True, range_bytes=1001
        )
    streams.stream_listens(
        spark, inbox, output, files_per_batch=4, raw=True, range_bytes=1500
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/listens").drop("batch"),
        dumps.dump_listens(lines_df),
    )


def test_play_counts_from_byte_range_reads_match_batch(spark, tmp_path, inbox, output):
    lines_df = write_unpacked_dumps(spark, tmp_path / "inbox", "ab")
    for _ in range(2):
        streams.stream_play_counts(spark, inbox, output, raw=True, range_bytes=1500)
    assert_rows_equal(
        open_play_count_store(spark, output).read("counts"),
        listens.play_counts(dumps.dump_listens(lines_df)),
    )


def test_raw_mode_rejects_output_with_file_sink_metadata_log(spark, inbox, output):
    streams.stream_listens(spark, inbox, output)
    with pytest.raises(ValueError, match="another output"):
        streams.stream_listens(spark, inbox, output, raw=True)


def test_batch_replay_after_crash_is_idempotent(spark, inbox, output, monkeypatch):
    for dump_name, epoch_seconds in [("a", 50), ("b", 10), ("c", 90)]:
        append_to_inbox(
            spark, inbox, build_dump_lines(dump_name, epoch_seconds), DUMP_LINES_SCHEMA
        )
    original_commit = BatchStore.commit

    def commit_and_crash(store, batch_id, **tables):
        original_commit(store, batch_id, **tables)
        if batch_id == 1:
            raise RuntimeError("lost before the stream recorded the batch")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchStore, "commit", commit_and_crash)
        streams.stream_play_counts(spark, inbox, output, files_per_batch=1)
    assert (
        open_play_count_store(spark, output)
        .read("counts")
        .agg(F.sum("play_count"))
        .first()[0]
        == 6
    )

    streams.stream_play_counts(spark, inbox, output, files_per_batch=1)
    expected_df = listens.play_counts(dumps.dump_listens(spark.read.parquet(inbox)))
    assert_rows_equal(open_play_count_store(spark, output).read("counts"), expected_df)


def test_archive_stream_records_failures_in_ledger_and_continues(
    spark, tmp_path, inbox, output
):
    lines = "\n".join(
        [
            make_listen_line("ana", "Tide", 60),
            "broken",
            make_listen_line("ana", "Tide", None),
            make_listen_line("bo", "Ebb", 0),
        ]
    )
    valid_archive = zstd_compress(
        make_tar_bytes(
            [
                ("top/COPYING", b"text\n"),
                ("top/01.listens", lines.encode()),
                ("top/empty", b""),
            ]
        )
    )
    for new_archives in (
        {"c": valid_archive, "b": valid_archive[:-3]},
        {"a": zstd_compress(make_tar_bytes([]))},
    ):
        write_files(
            tmp_path / "inbox",
            {
                f"{DAILY_DUMPS_PREFIX}{name}.tar.zst": content
                for name, content in new_archives.items()
            },
        )
        streams.stream_archives(spark, inbox, output, files_per_batch=1, raw=True)
    expected = {
        "a": ("ingested", 0, 0, None, None),
        "b": ("failed", 0, 0, None, None),
        "c": ("ingested", 3, 3, datetime(1970, 1, 1), datetime(1970, 1, 1, 0, 1)),
    }
    store = open_archive_store(spark, output)
    assert_rows_equal(
        store.read("ledger"),
        [
            (f"{DAILY_DUMPS_PREFIX}{name}.tar.zst", *entry)
            for name, entry in expected.items()
        ],
    )
    assert_rows_equal(
        store.read("listens").select("user_name"), [("ana",), ("ana",), ("bo",)]
    )


def test_committed_batch_leaves_no_intermediate_tables(spark, tmp_path, inbox, output):
    archive = zstd_compress(
        make_tar_bytes([("f", make_listen_line("ana", "Tide").encode())])
    )
    write_files(tmp_path / "inbox", {f"{DAILY_DUMPS_PREFIX}a.tar.zst": archive})
    scratch_glob = f"{get_scratch_root(spark)}/{{table,scope}}-*"
    paths_before = files.glob_paths(spark, scratch_glob)
    assert_rows_equal(
        streams.stream_archives(spark, inbox, output, raw=True), [("ingested", 1, 1)]
    )
    assert files.glob_paths(spark, scratch_glob) == paths_before


def test_likes_and_playlists_apply_out_of_order_events_by_sequence(
    spark, inbox, output
):
    events = generate_library_events(seed=15)
    for offset in range(3):
        append_to_inbox(spark, inbox, events[offset::3], library.EVENTS_SCHEMA)
        streams.stream_likes(spark, inbox, f"{output}/likes")
        streams.stream_playlists(spark, inbox, f"{output}/playlists")
        received_df = spark.read.parquet(inbox)
        assert_rows_equal(
            read_likes(spark, f"{output}/likes"), library.likes(received_df)
        )
        expected_playlists_df = (
            library.get_playlists_with_tracks(received_df)
            .withColumn("tracks", col("tracks.item_id"))
            .drop("created_at")
        )
        assert_rows_equal(
            read_playlists(spark, f"{output}/playlists"), expected_playlists_df
        )


def test_stale_or_invalid_writes_do_not_overwrite_latest_vector(spark, inbox, output):
    def make_write_row(seq, embedding, vector_id="a"):
        return vector_id, seq, at_minute(seq), embedding, None

    latest_write = make_write_row(5, [0.5] * 512)
    invalid_embeddings = [
        None,
        [1.0] * 511,
        [0.0] * 512,
        [None] + [1.0] * 511,
        [float("nan")] * 512,
    ]
    for batch in (
        [latest_write],
        [make_write_row(2, [1.0] * 512), latest_write],
        [
            make_write_row(6 + i, embedding, "ab"[i % 2])
            for i, embedding in enumerate(invalid_embeddings)
        ],
    ):
        append_to_inbox(spark, inbox, batch, WRITES_SCHEMA)
        report_df = streams.stream_vectors(spark, inbox, output)
    assert_rows_equal(FestivalIndex(spark, output).vectors(), [latest_write])
    assert_rows_equal(FestivalIndex(spark, output).write_counts(), [("a", 2)])
    assert_rows_equal(
        report_df,
        [
            ("accepted", 2),
            ("missing", 1),
            ("wrong_length", 1),
            ("zero", 1),
            ("not_finite", 2),
        ],
    )
