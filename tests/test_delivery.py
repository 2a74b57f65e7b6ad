from __future__ import annotations

import csv
import io
import random

import pytest

from carelake.domain import NULL_TOKENS
from carelake.sources import csv_records
from carelake.sources.delivery import (
    inspect_exports,
    list_exports,
    read_exports,
    schema_drift_report,
    source_catalog,
)
from tests.support import assert_same_rows, collect_sorted_rows, write_files


@pytest.fixture(params=["small", "large"])
def file_size(request, settings, monkeypatch):
    """Run a test with default settings, then force the large-file reader with tiny splits and chunks."""
    if request.param == "large":
        monkeypatch.setattr("carelake.sources.delivery.SMALL_FILE_BYTES", 0)
        monkeypatch.setattr(csv_records, "CHUNK_LINES", 3)
        settings({"spark.sql.files.maxPartitionBytes": "97"})


def load(spark, folder):
    files = inspect_exports(spark, list_exports(spark, folder))
    assert [file.problem for file in files] == [None] * len(files)
    return read_exports(spark, files)


def test_columns_are_aligned_by_header_across_files(spark, tmp_path):
    df = load(
        spark,
        write_files(
            tmp_path,
            {
                "t_2025_01.csv": "a,b\n1,2\n",
                "t_2025_02.csv": "b,c,a\n3,4,5\n",
                "t_2025_03.csv": "d,a\n",
            },
        ),
    )
    assert df.columns == ["a", "b", "c", "d", "source_file"]
    assert collect_sorted_rows(df) == [
        ("1", "2", None, None, "t_2025_01.csv"),
        ("5", "3", "4", None, "t_2025_02.csv"),
    ]


@pytest.mark.parametrize("last", ["plain", "two\nlines"])
def test_field_values_are_preserved_except_null_tokens(
    spark, tmp_path, file_size, last
):
    lines = [
        "\ufeffa,b",
        "",
        " x ,\ty",
        " \t",
        "short",
        "a,b",
        ",",
        '"  "',
        '5" pipe,#1\\',
        '"x,""y""",é祖',
    ]
    lines += [f'{token},"{token}"' for token in NULL_TOKENS] + [f' NA,"{last}"']
    expected = [
        (" x ", "\ty"),
        ("short", None),
        ("a", "b"),
        ("  ", None),
        ('5" pipe', "#1\\"),
        ('x,"y"', "é祖"),
    ]
    expected += [(None, None)] * (len(NULL_TOKENS) + 1) + [(" NA", last)]
    assert_same_rows(
        collect_sorted_rows(
            load(spark, write_files(tmp_path, {"t.csv": "\n".join(lines)})), "a", "b"
        ),
        expected,
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path, file_size, line_end):
    rng = random.Random(7)
    fragments = ["x", "é", ",", '"', '""', "\n", "\n\n", "\r\n", " ", ',"', '",', "\\"]
    records = [
        (
            str(i),
            *("".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(2)),
        )
        for i in range(120)
    ]
    records.append(("long", "a line\n" * 60, "end"))
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([("id", "a", "b"), *records])
    folder = write_files(tmp_path, {"t.csv": buffer.getvalue()})
    assert_same_rows(collect_sorted_rows(load(spark, folder), "id", "a", "b"), records)
    assert collect_sorted_rows(
        source_catalog(spark, folder), "record_count", "overlong_records"
    ) == [(len(records), 0)]


def test_large_multiline_file_is_split_across_partitions(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    folder = write_files(
        tmp_path, {"t.csv": "id,text\n" + "".join(f'{n},"a\nb"\n' for n in range(3000))}
    )
    records = csv_records.read_large_files(spark, [f"{folder}/t.csv"])
    sizes = [
        size
        for _, size in records.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == 3001 and max(sizes) < 1500


def test_catalog_reports_file_rejection_reasons(spark, tmp_path, file_size):
    # The last two files are intentionally corrupt.
    folder = write_files(
        tmp_path,
        {
            "fine_2025_01.csv": 'a,b\n1\n\n"x,y,z",2\n',
            "fine_2025_02.csv": "\n \na,b\n",
            "fine_2025_03_copy.csv": 'a\n"x\n,,,"\n',
            "wide_2025_01.csv": "a,b\n1,2,\n1,2\n1,2,3,4\n",
            "wide_2025_02.csv": 'a,b\n1,"x\ny",3\n',
            "zero_2025_01.csv": "",
            "old/fine_2025_01.csv": "a\n1\n",
            "fine_2025_04.CSV": "a\n1\n",
            "fine_2025_04.csv.bak": "a\n1\n",
            "_hidden.csv": "a\n1\n",
            "unclosed.csv": 'a,b\n1,"x\n' + "2,3\n" * 50,
            "latin.csv": "a\ncafé\n".encode("latin-1"),
        },
    )
    assert_same_rows(
        source_catalog(spark, folder).collect(),
        [
            ("fine_2025_01.csv", "fine", "2025_01", 2, 0, None),
            ("fine_2025_02.csv", "fine", "2025_02", 0, 0, None),
            ("fine_2025_03_copy.csv", "fine_2025_03_copy", None, 1, 0, None),
            ("wide_2025_01.csv", "wide", "2025_01", 3, 2, "overlong"),
            ("wide_2025_02.csv", "wide", "2025_02", 1, 1, "overlong"),
            ("zero_2025_01.csv", "zero", "2025_01", 0, 0, "empty"),
            ("_hidden.csv", "_hidden", None, 1, 0, None),
            ("unclosed.csv", "unclosed", None, 0, 0, "unreadable"),
            ("latin.csv", "latin", None, 1, 0, "encoding"),
        ],
    )


@pytest.mark.parametrize("last", ["plain", "two\nlines"])
def test_unquoted_carriage_return_terminates_record_in_all_readers(
    spark, tmp_path, file_size, last
):
    df = load(spark, write_files(tmp_path, {"t.csv": f'a,b\nx\r"y,z",2\n3,"{last}"\n'}))
    assert collect_sorted_rows(df, "a", "b") == [("3", last), ("x", None), ("y,z", "2")]


def test_handles_special_characters_and_duplicate_column_names(spark, tmp_path):
    file_name = "menü [1] a+b 50%.csv"
    df = load(
        spark,
        write_files(
            tmp_path, {file_name: 'a,a,A,,x.y`,"p,q",source_file\n1,2,3,4,5,6,7\n'}
        ),
    )
    assert df.columns == [
        "a",
        "a_2",
        "A_3",
        "_2",
        "x.y`",
        "p,q",
        "source_file_2",
        "source_file",
    ]
    assert collect_sorted_rows(df) == [(*"1234567", file_name)]


def test_header_versions_are_numbered_by_first_appearance(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "t_2025_01.csv": "b,a\n",
            "t_2025_02.csv": "a,b\n",
            "t_2025_03.csv": "b,a\n1,2,3\n",
            "t_2025_04.csv": "",
        },
    )
    assert collect_sorted_rows(schema_drift_report(spark, folder)) == [
        ("t", 1, 2, ["b", "a"], 2, ["t_2025_01.csv", "t_2025_03.csv"]),
        ("t", 2, 2, ["a", "b"], 1, ["t_2025_02.csv"]),
    ]


def test_empty_folder_is_allowed_and_missing_folder_raises(spark, tmp_path):
    assert source_catalog(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        list_exports(spark, str(tmp_path / "missing"))
