"""Tests for the listen history jobs. The edge-case names and corrupt files are synthetic."""

import json
import os
from collections import Counter
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, substring_index

from playmill.jobs import listens as jobs
from playmill.plans import listens
from playmill.queries.listens import YEAR_BOUNDS, approx_listening_stats
from playmill.sources import files
from playmill.sources.dump_lines import DUMP_LINES_SCHEMA
from playmill.sources.export_files import read_period, read_zone_map, zone_map
from tests.builders import LISTENS_SCHEMA, at_minute, make_listen_line, write_files
from tests.comparison import assert_rows_equal, run_sql


def write_table(spark, rows, path, schema=LISTENS_SCHEMA):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(str(path))
    return str(path)


def test_year_filter_detects_time_column_per_file_and_skips_invalid_files(
    spark, tmp_path, like_a_cluster, caplog
):
    naive_timestamps = [
        datetime(2024, 12, 31, 23, 59, 59),
        *YEAR_BOUNDS,
        datetime(2026, 1, 1),
        None,
    ]
    utc_timestamps = [ts and ts.replace(tzinfo=timezone.utc) for ts in naive_timestamps]
    export_dir = write_files(tmp_path / "export", {"broken.parquet": b"<html>"})
    columns_by_file = {
        "wall": {"created": naive_timestamps[::-1], "listened_at": naive_timestamps},
        "zoned": {"timestamp": utc_timestamps},
        "seconds": {"ts": [ts and int(ts.timestamp()) for ts in utc_timestamps]},
        "before": {"created": [naive_timestamps[0]] * 5},
        "timeless": {},
    }
    for name, columns in columns_by_file.items():
        pq.write_table(
            pa.table({"row": range(5), **columns}), f"{export_dir}/{name}.parquet"
        )

    output_dir = tmp_path / "out"
    assert_rows_equal(
        jobs.filter_export(spark, export_dir, str(output_dir), *YEAR_BOUNDS),
        [(6, 3, 2)],
    )
    filtered_listens = spark.read.parquet(str(output_dir / "listens")).select(
        "export_file", "row"
    )
    assert_rows_equal(
        filtered_listens,
        [
            (f"{name}.parquet", row)
            for name in ("wall", "zoned", "seconds")
            for row in (1, 2)
        ],
    )
    assert len(list(output_dir.glob("listens/source_file=*"))) == 3
    assert "unreadable" in caplog.text and "no time column" in caplog.text
    assert json.loads((output_dir / "metadata.json").read_text())["output_bytes"] > 0
    assert files.is_complete(spark, str(output_dir))


def test_year_filter_is_pushed_down_to_parquet_scan(spark, tiny_tables, capsys):
    read_period(
        zone_map(spark, f"{tiny_tables}/listens.parquet"), *YEAR_BOUNDS
    ).rows.explain("formatted")
    assert "GreaterThanOrEqual(listened_at" in capsys.readouterr().out


def test_read_period_prunes_files_outside_time_range(spark, tmp_path):
    before = datetime(2024, 12, 31, 23, 59, 58)
    inside = YEAR_BOUNDS[1]
    after = datetime(2026, 1, 1)
    columns_by_file = {
        "before": {"listened_at": [before, None]},
        "after": {"listened_at": pa.array([after], pa.timestamp("ms")), "extra": [1]},
        "seconds_before": {"ts": [5]},
        "untimed": {"listened_at": pa.array([None], pa.timestamp("us"))},
        "around": {"listened_at": [before, after]},
        "inside": {"listened_at": [None, inside]},
        "unbounded": {"listened_at": [before, inside]},
    }
    for name, columns in columns_by_file.items():
        pq.write_table(
            pa.table(columns),
            tmp_path / f"{name}.parquet",
            1,
            write_statistics=name != "unbounded",
        )
    filtered_listens = read_period(zone_map(spark, str(tmp_path)), *YEAR_BOUNDS).rows
    assert sorted(map(os.path.basename, filtered_listens.inputFiles())) == [
        "around.parquet",
        "inside.parquet",
        "unbounded.parquet",
    ]
    expected = [(f"{name}.parquet", inside, None) for name in ("inside", "unbounded")]
    assert_rows_equal(
        filtered_listens.select("export_file", "listened_at", "extra"), expected
    )


def test_stored_zone_map_is_reused_only_for_unchanged_files(spark, tmp_path):
    export_dir = tmp_path / "export"
    output_dir = str(tmp_path)
    export_dir.mkdir()
    for name in ("kept", "changed", "gone"):
        pq.write_table(pa.table({"ts": [5]}), export_dir / f"{name}.parquet")
    assert_rows_equal(
        jobs.build_zone_map(spark, str(export_dir), output_dir), [(3, 0, 3)]
    )

    # Corrupt the file but preserve its size and mtime to detect whether its footer is read again.
    original_stat = (export_dir / "kept.parquet").stat()
    (export_dir / "kept.parquet").write_bytes(bytes(original_stat.st_size))
    os.utime(
        export_dir / "kept.parquet",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    pq.write_table(pa.table({"ts": [7, 9]}), export_dir / "changed.parquet")
    (export_dir / "gone.parquet").rename(export_dir / "new.parquet")
    assert_rows_equal(
        jobs.build_zone_map(spark, str(export_dir), output_dir), [(3, 0, 4)]
    )
    zones = read_zone_map(spark, f"{output_dir}/zone_map").select(
        substring_index("path", "/", -1), "last_time"
    )
    assert_rows_equal(
        zones, [("kept.parquet", 5.0), ("changed.parquet", 9.0), ("new.parquet", 5.0)]
    )


def test_history_supports_partition_pruning_by_year(spark, tmp_path):
    rows = [
        ("ana", ts, "A", "t")
        for ts in (datetime(2024, 12, 31, 23), datetime(2025, 1, 1), None)
    ]
    monthly_counts = jobs.partition_history(
        spark, write_table(spark, rows, tmp_path / "in"), str(tmp_path)
    )
    assert_rows_equal(
        monthly_counts.select("listen_year", "listen_month", "n_listens"),
        [(2024, 12, 1), (2025, 1, 1), (None, None, 1)],
    )
    for pruned_file in tmp_path.glob("history/listen_year=2024/*/*.parquet"):
        pruned_file.write_bytes(b"unreadable")
    listens_2025 = (
        spark.read.schema(LISTENS_SCHEMA)
        .parquet(str(tmp_path / "history"))
        .filter(col("listen_year") == 2025)
    )
    assert_rows_equal(listens_2025, [(*rows[1], 2025, 1)])


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    names = [
        "NA",
        "null",
        "007",
        " x ",
        '"',
        '""',
        'a"b',
        "a,b",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "#x",
        "﻿x",
    ]
    names += ["\0", "é\U0001f3b5", "\t", "long" * 9000]
    rows = [
        (user, None, artist, track)
        for user in names
        for artist, track in [(None, user), (user, user)] * 2
    ]
    source_path = write_table(
        spark, [*rows, ("", None, "A", "t"), ("ana", None, "A", None)], tmp_path / "in"
    )
    jobs.export_play_csv(spark, source_path, str(tmp_path / "csv"), chunk_records=3)
    jobs.import_play_csv(spark, str(tmp_path / "csv"), str(tmp_path))
    expected = Counter(
        (user, f"{artist or 'Unknown'} - {track}") for user, _, artist, track in rows
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "play_counts")),
        [(*pair, count) for pair, count in expected.items()],
    )


def test_csv_import_supports_minimal_quoting(spark, tmp_path):
    csv_dir = write_files(
        tmp_path / "csv",
        {"1.csv": 'NA, a\\ - b \n"x,""y""","l1\nl2"\n', "2.csv": "NA, a\\ - b "},
    )
    jobs.import_play_csv(spark, csv_dir, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "play_counts")),
        [("NA", " a\\ - b ", 2), ('x,"y"', "l1\nl2", 1)],
    )


def test_merge_dumps_is_idempotent_across_interruptions_and_reruns(spark, tmp_path):
    export_dir = write_table(
        spark,
        [("ana", at_minute(0), "Ana", "Tide"), (None, at_minute(0), "Ana", "Tide")],
        tmp_path / "export",
    )
    output_dir = str(tmp_path / "counts")

    def append_and_merge(*dump_names):
        lines = [
            (name, "listens.json", 1, make_listen_line(user, "Tide", 0))
            for name in dump_names
            for user in ("ana", name)
        ]
        dumps_path = write_table(
            spark, lines, tmp_path / "dumps.parquet", DUMP_LINES_SCHEMA
        )
        return (
            jobs.merge_dumps(spark, export_dir, dumps_path, output_dir, batches=2)
            .first()
            .n_dumps_merged_now
        )

    assert append_and_merge("b", "c") == 2
    # Simulate the batch directory left by a run interrupted before writing its commit marker.
    jobs.open_play_count_store(spark, output_dir).read("counts").write.parquet(
        f"{output_dir}/batch-0000000003/counts"
    )
    assert append_and_merge("a") == 1
    assert append_and_merge() == 0
    epoch = datetime(1970, 1, 1)
    expected = [
        ("ana", "Ana - Tide", 4, 3, epoch, at_minute(0)),
        *((name, "Ana - Tide", 1, 1, epoch, epoch) for name in "abc"),
    ]
    assert_rows_equal(
        jobs.open_play_count_store(spark, output_dir).read("counts"), expected
    )


def test_estimated_distinct_counts_are_within_five_percent(spark, medium_tables):
    query = """
        SELECT unnest([coalesce(strftime(listened_at, '%Y-%m'), 'unknown'), 'all']) AS period, * FROM listens
    """
    count_exprs = "count(*), count(DISTINCT user_name), count(DISTINCT track_name), count(DISTINCT artist_name)"
    exact = sorted(
        run_sql(
            medium_tables,
            f"SELECT period, {count_exprs} FROM ({query}) GROUP BY period",
        )[1]
    )
    estimated = sorted(approx_listening_stats(spark, medium_tables).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for actual, expected in zip(estimated, exact):
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_summaries_handle_empty_history(spark):
    empty_listens = spark.createDataFrame([], LISTENS_SCHEMA)
    assert_rows_equal(
        listens.summarize_listens_approx(empty_listens), [("all", 0, 0, 0, 0)]
    )
    assert_rows_equal(
        listens.summarize_listens(empty_listens), [(0, 0, 0, 0, None, None, 0, None)]
    )
