"""Tests for reading CSV files from archive tables and directories. The malformed inputs are synthetic."""

import random

import pytest

from tests.support.builders import archive, write_files, write_table
from tests.support.plain_jobs import csv_rows
from tests.support.results import collect_tuples
from tillhouse.schemas import RAW_FILES
from tillhouse.sources.csv_files import read_csv_files, parse_fields
from tillhouse.sources.scratch import materialize


@pytest.fixture(params=["archive", "folder"])
def read(request, spark, tmp_path, configure):
    """Return a reader for a mapping of file name to content. Directory reads use input splits of a few lines each."""

    def read_contents(contents):
        if request.param == "archive":
            return read_csv_files(
                spark,
                write_table(tmp_path / "files.parquet", RAW_FILES, archive(contents)),
            )
        split_bytes = str(max(200, sum(map(len, contents.values())) // 60))
        configure({"spark.sql.files.maxPartitionBytes": split_bytes})
        return read_csv_files(spark, write_files(tmp_path / "in box", contents))

    return read_contents


def fields_by_file(files, num_fields):
    rows_by_file = {}
    for name, _, field_count, fields in collect_tuples(
        parse_fields(files.records, num_fields),
        "file_name",
        "line_no",
        "field_count",
        "fields",
    ):
        rows_by_file.setdefault(name, []).append(
            [field or "" for field in fields[:field_count]]
        )
    return rows_by_file


def test_parsing_matches_csv_module_on_random_files(read):
    rng = random.Random(1)
    tokens = [
        "a",
        "Zoë",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "#",
        "\t",
        "\N{SEEDLING}",
        "'",
        "\n\n",
    ]

    def generate_field():
        text = "".join(rng.choices(tokens, k=rng.randrange(4)))
        # Quotes inside a field are usually left unescaped, like inch marks.
        needs_quotes = (
            any(character in text for character in ",\r\n")
            or text.startswith('"')
            or rng.random() < 0.2
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def generate_csv(newline):
        return newline.join(
            [
                "h",
                *(
                    ",".join(generate_field() for _ in range(rng.randint(1, 5)))
                    for _ in range(500)
                ),
            ]
        )

    contents = {
        "unix.csv": generate_csv("\n") + "\n",
        "a+b 100%.csv": generate_csv("\r\n"),
        "below/ü.csv": generate_csv("\r\n"),
    }
    files = read(contents)
    expected = {name: csv_rows(text)[1:] for name, text in contents.items()}
    assert fields_by_file(files, 5) == expected
    expected_line_numbers = [
        (name, i + 1) for name in sorted(expected) for i in range(len(expected[name]))
    ]
    assert (
        collect_tuples(files.records, "file_name", "line_no") == expected_line_numbers
    )


def test_returns_one_header_row_per_file_including_blank_files(read):
    files = read(
        {
            "blank": " \n\r\n",
            "empty": "",
            "late": "\n \r\na,b\r\n\r\n1,2\r\n",
            "marked": '\N{BYTE ORDER MARK}"a\nb",c\n3,4',
            "only": "a,b",
        }
    )
    headers = dict(collect_tuples(files.headers, "file_name", "text"))
    assert headers == dict(
        blank=None, empty=None, late="a,b", marked='"a\nb",c', only="a,b"
    )
    assert collect_tuples(files.records, "file_name", "text") == [
        ("late", "1,2"),
        ("marked", "3,4"),
    ]


def test_quote_in_unquoted_field_is_literal_and_does_not_merge_lines(read):
    files = read(
        {"nails": 'h\n1,5" nail\n2,plain\n3,7" nail\n4,"a,b"\n5,9"\n6,"two\nlines"\n'}
    )
    names = ['5" nail', "plain", '7" nail', "a,b", '9"', "two\nlines"]
    assert fields_by_file(files, 2) == {
        "nails": [[str(row_id), name] for row_id, name in enumerate(names, 1)]
    }


def test_reads_17_megabyte_field_without_truncation(read):
    large_value = ('long "name",' * 70 + "\n") * 21_000
    files = read({"long": 'h\n1,"' + large_value.replace('"', '""') + '"\n'})
    assert fields_by_file(files, 2) == {"long": [["1", large_value]]}


def test_record_with_too_many_fields_is_counted_but_not_parsed(read):
    records_df = parse_fields(read({"wide": "h\n1,2,\n" + "x," * 30_000}).records, 2)
    assert collect_tuples(records_df, "field_count", "fields") == [
        (3, [None, None]),
        (30_001, [None, None]),
    ]


def test_rejects_only_the_file_with_an_unclosed_quote(read):
    files = read(
        {
            "open": 'h\n0,fine\n1,"never closed\n' + "2,5 nails\n" * 500,
            "sound": 'h\n3,"a"\n',
        }
    )
    assert collect_tuples(files.headers) == [
        ("open", None, "open_quote"),
        ("sound", "h", None),
    ]
    assert collect_tuples(files.records, "file_name") == [("sound",)]


def test_rejects_misencoded_and_hidden_files_and_ignores_success_markers(
    spark, tmp_path
):
    names = [
        "a.csv",
        "_b.csv",
        "deep/.c.csv",
        "_old/d.csv",
        "_SUCCESS",
        "deep/_SUCCESS",
    ]
    input_dir = write_files(
        tmp_path / "in",
        {"old.csv": "h\nCafé\n", **dict.fromkeys(names, "h\n1\n")},
        "latin-1",
    )
    files = read_csv_files(spark, input_dir)
    hidden_errors = dict.fromkeys(["_b.csv", "_old", "deep/.c.csv"], "hidden_name")
    assert dict(collect_tuples(files.headers, "file_name", "fault")) == {
        "a.csv": None,
        "old.csv": "bad_encoding",
        **hidden_errors,
    }
    assert collect_tuples(files.records) == [("a.csv", 1, "1")]
    assert collect_tuples(read_csv_files(spark, f"{input_dir}/_b.csv").headers) == [
        ("_b.csv", None, "hidden_name")
    ]


def test_reads_single_file_with_custom_encoding(spark, tmp_path):
    input_dir = write_files(tmp_path, {"old.csv": "h\nZoë,Öl\n"}, "latin-1")
    assert fields_by_file(
        read_csv_files(spark, f"{input_dir}/old.csv", "ISO-8859-1"), 2
    ) == {"old.csv": [["Zoë", "Öl"]]}


def test_tracks_quote_state_across_arrow_batches_in_a_split(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    content = "h\n" + '1,"a,""\n\n"",b\n"c,5"\n\n",",""\n' * 7
    files = read_csv_files(spark, write_files(tmp_path, {"a": content, "b": content}))
    assert fields_by_file(files, 3) == dict.fromkeys(
        "ab", [["1", 'a,"\n\n",b\nc', '5"'], [",", ""]] * 7
    )


def test_materializes_lines_without_shuffle_or_sort(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_materialize(df, label):
        if "line" in df.columns:
            df.explain()
        return materialize(df, label)

    monkeypatch.setattr(
        "tillhouse.sources.csv_files.materialize", explain_and_materialize
    )
    read_csv_files(spark, write_files(tmp_path, {"a": "h\n1\n"}))
    plan = capsys.readouterr().out
    assert "FileScan text" in plan and "Exchange" not in plan and "Sort" not in plan
