"""Test dump line parsing, using synthetic malformed lines."""

from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from playmill.jobs.listens import parse_dumps
from playmill.plans import dumps
from playmill.sources.dump_lines import (
    DUMP_LINES_SCHEMA,
    read_whole_file_lines,
    read_dump_lines,
)
from playmill.sources.store import read_store
from tests.builders import make_listen_line, write_files
from tests.comparison import assert_rows_equal

VALID_LINE = make_listen_line("ana", "Tide")


def create_dump_lines_df(spark, lines):
    return spark.createDataFrame(
        [("dump", str(i), 1, line) for i, line in enumerate(lines)], DUMP_LINES_SCHEMA
    )


def test_each_line_is_counted_in_one_category(spark):
    lines_by_category = {
        "n_blank": ["", " \t\r"],
        "n_malformed": [
            *(VALID_LINE[:length] for length in range(1, len(VALID_LINE))),
            *(
                VALID_LINE + suffix
                for suffix in (" x", "}", VALID_LINE, f",{VALID_LINE}", ",", "]}")
            ),
            *(
                VALID_LINE + suffix
                for suffix in (
                    '],"x":[1',
                    '],"closed":true} junk',
                    f'],"objects":[{{}},{VALID_LINE}',
                    ",{}]}",
                )
            ),
            *(
                "null",
                "3",
                '"text"',
                f"[{VALID_LINE}]",
                VALID_LINE.replace('"', "'"),
                VALID_LINE.replace("Tide", "Ti\tde"),
                " ",
            ),
            *(
                VALID_LINE.replace('"Ana"', invalid_value)
                for invalid_value in (
                    "Ana",
                    "01",
                    '"A" "B"',
                    '"\\q"',
                    "[1,]",
                    "NaN",
                    "-Infinity",
                )
            ),
        ],
        "n_incomplete": [
            *(
                "{}",
                make_listen_line("", "Tide"),
                make_listen_line("ana", None),
                '{"user_name":"a","track_metadata":7}',
            ),
            *(
                make_listen_line(*names)
                for names in [
                    ({}, []),
                    ("ana", ["Tide"]),
                    ({"a": 1}, "Tide"),
                    (True, "Tide"),
                ]
            ),
        ],
        "n_accepted": [
            *(
                VALID_LINE,
                f" {VALID_LINE}\r",
                make_listen_line(" ", "null"),
                VALID_LINE.replace('"Ana"', '"Ana", "additional_info": []'),
            ),
            *(
                make_listen_line("{}", "[untitled]", "never"),
                make_listen_line("true", "false"),
            ),
            VALID_LINE.replace("{", '{"_seal":[],'),
        ],
    }
    cases = [
        (line, category)
        for category, lines in lines_by_category.items()
        for line in lines
    ]
    for row in dumps.build_file_report(
        create_dump_lines_df(spark, [line for line, _ in cases])
    ).collect():
        line, category = cases[int(row.member_path)]
        assert row[category] == row.n_lines == 1, line


def test_only_in_range_integer_epoch_seconds_parse_as_timestamps(spark, like_a_cluster):
    expected_by_input = {
        0: datetime(1970, 1, 1),
        -1: datetime(1969, 12, 31, 23, 59, 59),
        9223372036: datetime(2262, 4, 11, 23, 47, 16),
    }
    expected_by_input |= dict.fromkeys(
        [
            9223372037,
            1_700_000_000_000,
            -(2**63),
            10**30,
            1.5,
            "17",
            "yesterday",
            True,
            None,
        ]
    )
    parsed_df = dumps.dump_listens(
        create_dump_lines_df(
            spark,
            [
                make_listen_line("ana", "Tide", raw_value)
                for raw_value in expected_by_input
            ],
        )
    )
    assert_rows_equal(
        parsed_df.select("member_path", "listened_at"),
        [(str(i), timestamp) for i, timestamp in enumerate(expected_by_input.values())],
    )


def test_preserves_raw_field_values(spark):
    line = """{"user_name": 7, "extra": {"user_name": "x"}, "track_metadata": {"track_name": " \\u00e9 ",
        "additional_info": {"artist_mbids": ["first", "second"], "recording_mbid": "R"}}}""".replace(
        "\n", ""
    )
    parsed_df = dumps.dump_listens(create_dump_lines_df(spark, [line]))
    assert_rows_equal(
        parsed_df, [("dump", "0", 1, "7", None, " é ", None, None, "R", None, "first")]
    )


def test_text_fields_accept_only_strings_and_numbers(spark):
    line = VALID_LINE.replace(
        '"Ana"',
        '["Ana"], "release_name": 1.5, "additional_info": {"artist_mbids": [{}, "second"]}',
    )
    parsed_df = dumps.dump_listens(create_dump_lines_df(spark, [line]))
    assert_rows_equal(
        parsed_df.select("artist_name", "release_name", "artist_mbid"),
        [(None, "1.5", None)],
    )


def test_listen_files_are_found_in_nested_folders(spark, tmp_path):
    included = [
        ".listens.json",
        "_listens.json",
        "_part/x",
        "a.b/2025/12",
        "deep/er/My_LISTENS.json",
        "listens-1.jsonl",
    ]
    excluded = ["listens.JSON", "12.listens", "listens/feedback.jsonl"]
    root = write_files(
        tmp_path / "in",
        {
            f"dump 1+/{name}": f"{VALID_LINE}\nbroken\n{VALID_LINE}"
            for name in included + excluded
        },
    )
    output = str(tmp_path / "out")

    assert parse_dumps(spark, root, output).first().n_rows == 2 * len(included)
    listens_df = spark.read.parquet(f"{output}/listens").select(
        "dump_name", "member_path", "line_no"
    )
    assert_rows_equal(
        listens_df,
        [("dump 1+", name, line_no) for name in included for line_no in (1, 3)],
    )

    assert parse_dumps(spark, root, output, max_files=1).first().n_rows == 2
    assert_rows_equal(
        spark.read.parquet(f"{output}/listens").select("member_path").distinct(),
        [(included[0],)],
    )


def test_excluded_files_are_never_opened(spark, tmp_path):
    root = write_files(
        tmp_path,
        {"dump/a": VALID_LINE, "dump/b": VALID_LINE, "dump/notes.txt": VALID_LINE},
    )
    lines_df = read_dump_lines(
        spark, root, lambda files_df: dumps.filter_listen_files(files_df, max_files=1)
    )
    for name in ("b", "notes.txt"):
        (tmp_path / "dump" / name).unlink()
    assert_rows_equal(lines_df, [("dump", "a", 1, VALID_LINE)])


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        f"{line_no} " + "é" * (line_no % 700) if line_no % 9 else ""
        for line_no in range(1, 9000)
    ]
    root = write_files(tmp_path, {"dump/big": "\n".join(lines) + "\n"})
    expected = [("dump", "big", line_no, line) for line_no, line in enumerate(lines, 1)]
    assert_rows_equal(read_dump_lines(spark, root), expected)
    assert_rows_equal(read_whole_file_lines(read_store(spark, root)), expected)


@pytest.mark.parametrize("range_bytes", [1, 7])
def test_parallel_file_read_handles_arbitrary_split_boundaries(
    spark, tmp_path, range_bytes
):
    texts = {
        "open": "é🎵\n\nlonger than a range\r\n日",
        "closed": "\nsix b.\nabcdef\n",
        "short": "a",
        "empty": "",
    }
    root = write_files(tmp_path, {f"dump/{name}": text for name, text in texts.items()})
    rows = (
        read_dump_lines(spark, root, range_bytes=range_bytes)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected = [
        ("dump", name, line_no, line)
        for name, text in texts.items()
        for line_no, line in enumerate(
            text.removesuffix("\n").split("\n") if text else [], 1
        )
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert len({row.task for row in rows if row.member_path == "open"}) >= 3
