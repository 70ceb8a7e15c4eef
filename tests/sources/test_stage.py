import bz2
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.sources.stage import TEMP_UPLOAD_PATTERN, Stage
from tests.builders import (
    T0,
    timestamp_at,
    collect_row_counts,
    get_executed_plan,
    collect_rows,
    get_scan_metric,
    write_file,
)

EDGE_CASE_FILENAMES = [
    "s/year=2021/a copy+1.json",
    "s/[odd]{1}*.json",
    "s/50%25 é.json",
    "s/a/b/c/d/e/f/g.gz",
]
EDGE_CASE_FILENAMES += ["s/_x.json", "s/.folder/y.json.gz", "s/12:30.json"]


@pytest.fixture
def split_small(set_conf):
    """Make files of a few kilobytes span many input splits and Arrow batches."""
    set_conf("spark.sql.files.maxPartitionBytes", "2000")
    set_conf("spark.sql.files.openCostInBytes", "100")
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "37")


def test_lineage_preserves_special_characters_in_filenames(spark, tmp_path):
    root = tmp_path / "landing area+1"
    for name in EDGE_CASE_FILENAMES:
        write_file(root, name, "first\n\nthird\n")
    stage = Stage(spark, str(root))
    expected_lines = [(1, T0, "first"), (2, T0, ""), (3, T0, "third")]

    assert collect_row_counts(stage.lines()) == Counter(
        (name, *line) for name in EDGE_CASE_FILENAMES for line in expected_lines
    )
    assert collect_row_counts(
        stage.lines(dict.fromkeys(EDGE_CASE_FILENAMES[1:], 13)), "filename"
    ) == Counter(zip(EDGE_CASE_FILENAMES[1:] * 3))
    assert collect_row_counts(stage.listing(), "filename") == Counter(
        zip(EDGE_CASE_FILENAMES)
    )
    assert collect_row_counts(stage.find(stage.listing())) == collect_row_counts(
        stage.listing()
    )
    assert collect_row_counts(stage.files(stage.sizes()), "body") == {
        ("first\n\nthird\n",): len(EDGE_CASE_FILENAMES)
    }


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 20])
def test_text_and_line_numbers_match_across_read_strategies(
    spark, tmp_path, split_small, whole_file_bytes
):
    lines_by_file = {
        "long.json": [f"{n} é" if n % 7 else "" for n in range(3000)]
        + ["x" * 9000, "a\rb", ""],
        "blank.json": [""],
        "packed.gz": [str(n) for n in range(100)],
    }
    for name, lines in lines_by_file.items():
        write_file(tmp_path, name, "\n".join(lines) + "\n")
    write_file(tmp_path, "unended.json", "a\nb")
    lines_by_file["unended.json"] = ["a", "b"]
    for name in ("marked.json", "marked.gz", "_marked.json", "_marked.gz"):
        lines_by_file[name] = [
            "{}",
            "\ufeffinside",
            *lines_by_file["long.json"],
            "last",
        ]
        write_file(tmp_path, name, "\ufeff" + "\n".join(lines_by_file[name]))
    expected = [
        (f, n, text)
        for f, lines in lines_by_file.items()
        for n, text in enumerate(lines, 1)
    ]

    stage = Stage(spark, str(tmp_path), whole_file_bytes)
    for selected_files in (None, stage.sizes()):
        lines_df = stage.lines(selected_files).drop("file_last_modified")
        assert collect_row_counts(lines_df) == Counter(expected)
        filtered_df = lines_df.filter("line_number > 1 AND line_text LIKE '%9%'")
        assert collect_row_counts(filtered_df) == Counter(
            row for row in expected if "9" in row[2]
        )


def test_large_file_is_partitioned_without_shuffle_or_python_udf(
    spark, tmp_path, split_small
):
    write_file(tmp_path, "long.json", "line\n" * 4000)
    lines_df = Stage(spark, str(tmp_path), whole_file_bytes=100).lines(
        {"long.json": 20_000}
    )
    assert not re.search(r"\bExchange|Python|Arrow", get_executed_plan(lines_df))
    assert len(collect_row_counts(lines_df, F.spark_partition_id())) >= 10


@pytest.mark.parametrize(("whole_file_bytes", "passes"), [(1 << 20, 1), (0, 2)])
def test_filename_filter_prunes_other_files(
    spark, tmp_path, set_conf, whole_file_bytes, passes
):
    set_conf("spark.sql.adaptive.enabled", "false")
    for day in range(5):
        write_file(tmp_path, f"{day}/a b.json", "line\n")
    lines_df = Stage(spark, str(tmp_path), whole_file_bytes).lines()
    filtered_df = lines_df.filter(F.col("filename").startswith("3/a "))
    assert collect_rows(filtered_df, "line_text") == [("line",)]
    assert get_scan_metric(filtered_df, "numFiles") == passes


def test_small_files_use_text_source_only_if_possibly_compressed(spark, tmp_path):
    def read_with_and_without_file_list():
        stage = Stage(spark, str(tmp_path))
        return stage.lines(), stage.lines(stage.sizes())

    write_file(tmp_path, "a.json", "\ufeffé\n\nlast")
    write_file(tmp_path, "empty.json", "")
    expected = [("a.json", 1, "é"), ("a.json", 2, ""), ("a.json", 3, "last")]
    for lines_df in read_with_and_without_file_list():
        assert collect_row_counts(lines_df.drop("file_last_modified")) == Counter(
            expected
        )
        assert set(re.findall(r"FileScan (\w+)", get_executed_plan(lines_df))) == {
            "binaryFile"
        }

    (tmp_path / "b.json.bz2").write_bytes(bz2.compress(b"packed\n"))
    write_file(tmp_path, "no ending", "bare\n")
    expected += [("b.json.bz2", 1, "packed"), ("no ending", 1, "bare")]
    for lines_df in read_with_and_without_file_list():
        assert collect_row_counts(lines_df.drop("file_last_modified")) == Counter(
            expected
        )


def test_listing_includes_empty_and_hidden_files(spark, tmp_path):
    write_file(tmp_path, "a/empty.json", "", timestamp_at(5))
    write_file(tmp_path, "_hidden", "é", timestamp_at(0.25))
    listing_df = Stage(spark, str(tmp_path)).listing()
    assert collect_row_counts(listing_df) == {
        ("a/empty.json", 0, timestamp_at(5)): 1,
        ("_hidden", 2, timestamp_at(0.25)): 1,
    }


def test_temp_upload_files_are_excluded_only_when_configured(spark, tmp_path):
    for name in ("a.json", ".a.json.crc", ".uploading", "b._COPYING_"):
        write_file(tmp_path, name, "")
    assert Stage(spark, str(tmp_path)).sizes().keys() == {
        "a.json",
        ".uploading",
        "b._COPYING_",
    }
    assert Stage(spark, str(tmp_path), pass_over=TEMP_UPLOAD_PATTERN).sizes() == {
        "a.json": 0
    }
