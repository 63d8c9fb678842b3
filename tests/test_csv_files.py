"""Tests for reading CSV exports. The malformed lines are synthetic test data."""

import csv
import io
import random

import pytest

from reeltally.plans.bronze import Bronze
from reeltally.quality.csv_lines import find_malformed_lines
from reeltally.sources.csv_files import read_csv
from reeltally.sources.line_archive import (
    LINE_END,
    MOVIES_HEADER,
    RATINGS_HEADER,
    restore_csv_files,
    with_archived_file_name,
)
from reeltally.sources.schemas import LINES_SCHEMA, MOVIES_SCHEMA, RATINGS_SCHEMA
from tests.support import create_df, collect_sorted_rows


def parse_csv_lines(spark, folder, schema, lines):
    (folder / "export.csv").write_text("\n".join(["header", *lines]), encoding="utf-8")
    return [tuple(row) for row in read_csv(spark, str(folder), schema).collect()]


def test_quoted_titles_preserve_commas_quotes_backslashes_and_spaces(spark, tmp_path):
    expected = {
        '1,"Harbour, The (1995)",Fable': (1, "Harbour, The (1995)", "Fable"),
        '2,"""Grand"" Geese (1998)",Fable': (2, '"Grand" Geese (1998)', "Fable"),
        '3,"Ends in \\",Fable': (3, "Ends in \\", "Fable"),
        "4,  padded , Fable": (4, "  padded ", " Fable"),
        '5,"",': (5, None, None),
        "6,Short": (6, "Short", None),
        "7,One,too,many": (7, "One", "too"),
        MOVIES_HEADER: (None, "title", "genres"),
    }
    assert parse_csv_lines(spark, tmp_path, MOVIES_SCHEMA, expected) == list(
        expected.values()
    )


def test_unparseable_number_does_not_affect_other_fields(spark, tmp_path):
    expected = {
        "+1,-2,4,20000000000": (1, -2, 4.0, 20_000_000_000),
        '12.0,2,"3,5",7': (None, 2, None, 7),
        "9223372036854775808,2,4f,2020-01-01": (None, 2, None, None),
        "９,x,n/a,7": (None, None, None, 7),
    }
    assert parse_csv_lines(spark, tmp_path, RATINGS_SCHEMA, expected) == list(
        expected.values()
    )


def test_unbalanced_quote_does_not_consume_next_line(spark, tmp_path):
    rows = parse_csv_lines(
        spark,
        tmp_path,
        MOVIES_SCHEMA,
        ['1,"Never closed,Fable', "", '2,Mid"dle,Fable', "3,Fine,Fable"],
    )
    assert [row[0] for row in rows] == [1, 2, 3]


def test_restored_files_preserve_lines_and_map_to_original_file_names(spark, tmp_path):
    records = {"a b+%41.csv": ' "x", \\ ', "_/=*" + "é" * 300: "#1,2", "": '""'}
    lines = [
        (name, line_number, line)
        for name in records
        for line_number, line in enumerate(["head", "", records[name]], 1)
    ]
    archive_df = create_df(spark, lines, LINES_SCHEMA)
    restore_csv_files(archive_df, f"{tmp_path}/csv", RATINGS_HEADER, by_file=True)
    text_df = (
        spark.read.option("recursiveFileLookup", "true")
        .text(f"{tmp_path}/csv")
        .select("*", "_metadata.file_path")
    )
    restored_df = with_archived_file_name(text_df, archive_df).select(
        "file_name", "value"
    )
    assert collect_sorted_rows(restored_df) == sorted(
        [*records.items(), *((name, RATINGS_HEADER) for name in records)]
    )


def test_arbitrary_titles_round_trip_through_archive_and_reader(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *'"",,\\ \t#\'|;a',
        *"\x00\x0b\x1a\x85\xa0\u2028\ufeff\u0301\U0001f3ac",
        "null",
        "NaN",
        "\\N",
    ]

    def generate_field():
        return "".join(rng.choices(fragments, k=rng.randint(1, 4)))

    movies = [
        (movie_id, generate_field(), generate_field()) for movie_id in range(5_000)
    ]
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer, lineterminator="\n").writerows(
        [MOVIES_SCHEMA.names, *movies]
    )
    lines_df = create_df(
        spark,
        [
            ("f", line_number, line)
            for line_number, line in enumerate(csv_buffer.getvalue().split("\n"), 1)
        ],
        LINES_SCHEMA,
    )
    restore_csv_files(lines_df, f"{tmp_path}/movies", MOVIES_HEADER)
    assert (
        set(collect_sorted_rows(Bronze(spark, str(tmp_path)).movies())) ^ set(movies)
        == set()
    )
    assert collect_sorted_rows(find_malformed_lines(lines_df, MOVIES_SCHEMA)) == []


def test_archive_preserves_carriage_returns_and_control_characters(spark, tmp_path):
    records = [MOVIES_HEADER, '1,"a\rb (1990)",X', "\x01", " \t"]
    lines_df = create_df(
        spark,
        [("f", line_number, line) for line_number, line in enumerate(records, 1)],
        LINES_SCHEMA,
    )
    restore_csv_files(lines_df, f"{tmp_path}/movies", MOVIES_HEADER)
    assert collect_sorted_rows(Bronze(spark, str(tmp_path), LINE_END).movies()) == [
        (None, None, None),
        (1, "a\rb (1990)", "X"),
    ]
    assert collect_sorted_rows(
        find_malformed_lines(lines_df, MOVIES_SCHEMA).select("raw_line", "fault")
    ) == [("\x01", "too_few_fields")]


def test_reader_strips_crlf_line_endings(spark, tmp_path):
    (tmp_path / "movies.csv").write_bytes(
        f"{MOVIES_HEADER}\r\n1,One,A\r\n\r\n2,Two,B\r\n".encode()
    )
    assert collect_sorted_rows(Bronze(spark, str(tmp_path)).movies()) == [
        (1, "One", "A"),
        (2, "Two", "B"),
    ]


def test_malformed_lines_are_classified_by_error_precedence(spark):
    expected_errors = {
        "x,2": "too_few_fields",
        "x,2,3,4,5": "too_many_fields",
        '1,2,"3,5",4': "bad_number",
        RATINGS_HEADER: "bad_number",
    }
    valid_lines = [",,,", '"1","",4,-1', "1,2,45,9223372036854775807", ""]
    lines_df = create_df(
        spark,
        [
            ("f", line_number, line)
            for line_number, line in enumerate(["x", *expected_errors, *valid_lines], 1)
        ],
        LINES_SCHEMA,
    )
    assert (
        dict(
            find_malformed_lines(lines_df, RATINGS_SCHEMA)
            .select("raw_line", "fault")
            .collect()
        )
        == expected_errors
    )


def test_missing_export_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ratings"):
        Bronze(spark, str(tmp_path)).ratings()
