"""Tests for CSV dialect parsing and tolerant loading. The malformed lines are synthetic."""

import gzip
import random
from unittest import mock

import pytest
from pyspark.sql.types import IntegerType

from spendlens.functions.csv_fields import CsvFormat
from spendlens.jobs.load import load_folder
from spendlens.schemas import EXPENSES_RAW, STAGED_LINES, Field, TableSpec
from spendlens.sources import csv_files, staging
from spendlens.sources.csv_files import (
    load_tolerant,
    read_csv,
    read_lines,
    split_lines,
    write_csv,
)
from spendlens.sources.staging import find_uploads
from tests.support import to_multiset, make_file_lines, frame

FIELDS = (
    Field("k", IntegerType(), required=True),
    Field("s", width=3),
    Field("v", IntegerType()),
)
SPEC = TableSpec("sample", FIELDS)

ACCEPTED_LINES = {
    "1, a ,1": (1, "a", 1),
    "2,NULL,2": (2, None, 2),
    '3,"null",3': (3, None, 3),
    '4,"",4': (4, None, 4),
    '8, "x,y" ,8': (8, "x,y", 8),
    '9," p ",9': (9, " p ", 9),
    '10,"q""r",10': (10, 'q"r', 10),
    "11,e,null": (11, "e", None),
    '" +12 ",a"\\,-0': (12, 'a"\\', 0),
}
REJECTED_LINES = {
    "6,c": "malformed",
    "7,d,7,8": "malformed",
    '1,"open,1': "malformed",
    '1,"a"b,1': "malformed",
    ",long,x": "missing_required",
    "zz,long,5": "bad_number",
    "2147483648,a,1": "bad_number",
    "13,long,13": "too_long",
}


def reference_split_line(line: str) -> list | None:
    """Split a CSV line with a character-level state machine. Return None if its quoting is malformed."""
    values, state, value = [], "before", ""
    for character in line + ",":
        if state == "quoted":
            state, value = (
                ("closing", value) if character == '"' else (state, value + character)
            )
        elif state == "closing" and character == '"':
            state, value = "quoted", value + '"'
        elif character == ",":
            values.append(value.rstrip(" \t") if state == "bare" else value)
            state, value = "before", ""
        elif state == "bare":
            value += character
        elif character in " \t":
            state = "before" if state == "before" else "after"
        elif state == "before":
            state, value = ("quoted", "") if character == '"' else ("bare", character)
        else:
            return None
    return (
        None
        if state == "quoted"
        else [None if value in ("", "NULL", "null") else value for value in values]
    )


def test_split_lines_matches_reference_parser_on_random_input(spark):
    rng = random.Random(2)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ",",
        " ",
        "\t",
        "a",
        "é",
        "\\",
        "null",
        "\r",
        " ",
    ]
    lines = {"".join(rng.choices(tokens, k=rng.randint(2, 12))) for _ in range(20_000)}
    lines = [line for line in lines if line.strip(" \t")]

    def build_expected_row(line):
        values = reference_split_line(line)
        return (
            (line, True, *values)
            if values and len(values) == 3
            else (line, False, None, None, None)
        )

    actual_df = split_lines(
        frame(spark, STAGED_LINES, make_file_lines("f", *lines)), SPEC
    ).drop("file_name", "line_no")
    assert to_multiset(actual_df) == to_multiset(map(build_expected_row, lines))


@pytest.mark.parametrize(("delimiter", "quote"), [(";", "'"), ("|", "^"), ("]", "\\")])
def test_split_lines_supports_custom_delimiter_and_quote(spark, delimiter, quote):
    rng = random.Random(3)
    translation = str.maketrans(f',"{delimiter}{quote}', f'{delimiter}{quote},"')
    tokens = ['"', '""', ",", ",", " ", "a", "N/A", delimiter, quote]
    lines = {
        "," + "".join(rng.choices(tokens, k=rng.randint(1, 8))) for _ in range(3000)
    }

    def build_expected_row(line):
        values = reference_split_line(line)
        if not values or len(values) != 3:
            return line.translate(translation), False, None, None, None
        return (
            line.translate(translation),
            True,
            *[None if v in (None, "N/A") else v.translate(translation) for v in values],
        )

    staged_df = frame(
        spark,
        STAGED_LINES,
        make_file_lines(
            "f", "second header", *[line.translate(translation) for line in lines]
        ),
    )
    actual_df = split_lines(
        staged_df, SPEC, CsvFormat(delimiter, quote, 2, ("", "N/A"))
    ).drop("file_name", "line_no")
    assert to_multiset(actual_df) == to_multiset(map(build_expected_row, lines))


def test_loads_tab_delimited_file_without_header(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("1\t\t 2\n")
    accepted_df, _ = load_tolerant(
        spark, str(tmp_path), SPEC, CsvFormat("\t", header_lines=0), numbered=True
    )
    assert to_multiset(accepted_df) == to_multiset([("a.tsv", 1, 1, None, 2)])


def test_read_csv_skips_headers_in_combined_and_split_files_without_materializing(
    spark, tmp_path, configure
):
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "1",
    }
    configure({**partition_conf, "spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    for count in (0, 1, 2, 5, 900):
        (tmp_path / f"{count}.csv").write_text(
            "\nk,s,v\n" + "".join(f"{n},a,1\n" for n in range(count))
        )
    with mock.patch.object(
        csv_files, "materialize", side_effect=AssertionError("copied to scratch")
    ):
        actual_df = read_csv(
            spark, str(tmp_path), SPEC, CsvFormat(header_lines=2)
        ).select("file_name", "k")
    assert to_multiset(actual_df) == to_multiset(
        (f"{count}.csv", str(n)) for count in (1, 2, 5, 900) for n in range(count)
    )


def test_load_folder_loads_in_batches_and_reports_every_entry(
    namespace, tmp_path, monkeypatch
):
    monkeypatch.setattr(staging, "_MAX_FILES_PER_BATCH", 2)
    folder = tmp_path / "export"
    (folder / "old").mkdir(parents=True)
    for name, text in {
        "a.csv": "h\n1;a;1\nbad\n",
        "b.csv": "h\n2;b;2",
        "_c.csv": "h\n3;c;3",
        "empty.csv": "",
    }.items():
        (folder / name).write_text(text)
    for _ in range(2):
        assert to_multiset(
            load_folder(namespace, str(folder), SPEC, CsvFormat(";"))
        ) == to_multiset(
            [
                ("a.csv", "loaded", 1, 1, 3),
                ("b.csv", "loaded", 1, 0, None),
                ("empty.csv", "empty", 0, 0, None),
                ("_c.csv", "unreadable_name", 0, 0, None),
                ("old", "subfolder", 0, 0, None),
            ]
        )
    assert to_multiset(namespace.table(SPEC.name).select(SPEC.columns)) == to_multiset(
        [(1, "a", 1), (2, "b", 2)]
    )


def test_write_csv_rejects_value_with_line_break(spark, tmp_path):
    with pytest.raises(Exception, match="a value of s holds a line break"):
        write_csv(frame(spark, "s string", [("two\nlines",)]), str(tmp_path / "out"))


def test_long_fields_are_not_truncated(spark):
    quoted = 'x,"' * 200_000
    unquoted = "y " * 200_000 + "z"
    line = '1,"' + quoted.replace('"', '""') + '",' + unquoted + " " * 100_000
    row = split_lines(
        frame(spark, STAGED_LINES, make_file_lines("f", line)), SPEC
    ).first()
    assert (row.s == quoted, row.v == unquoted) == (True, True)


def test_every_data_line_is_accepted_or_rejected(spark, tmp_path):
    path = tmp_path / "sample.csv"
    path.write_text(
        "\n".join(["﻿k,s,v", *ACCEPTED_LINES, "", " \t", *REJECTED_LINES]),
        encoding="utf-8",
    )
    accepted_df, rejected_df = load_tolerant(spark, str(path), SPEC)
    assert to_multiset(accepted_df.select(SPEC.columns)) == to_multiset(
        ACCEPTED_LINES.values()
    )
    assert to_multiset(rejected_df.select("line_text", "reject_reason")) == to_multiset(
        REJECTED_LINES.items()
    )
    # count() prunes every column, but each line must still be validated on all of them.
    assert (accepted_df.count(), rejected_df.count()) == (
        len(ACCEPTED_LINES),
        len(REJECTED_LINES),
    )
    assert read_csv(spark, str(path), SPEC).count() == len(ACCEPTED_LINES) + len(
        REJECTED_LINES
    )


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 1501)]
    (tmp_path / "año 100%+.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "windows.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    expected = [
        (path.name, line_no, text)
        for path in tmp_path.iterdir()
        for line_no, text in enumerate(lines, 1)
    ]
    assert to_multiset(read_lines(spark, str(tmp_path))) == to_multiset(expected)


def test_find_uploads_raises_on_empty_staging_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="csv_expenses"):
        find_uploads(spark, str(tmp_path), EXPENSES_RAW)
