"""Folders of CSV files: line numbers across splits, subfolders, and the rules of the table ingest."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import AnalysisException

from screenlens.operators.ingest import OUTPUT_COLUMNS, folder_lines, number_lines
from screenlens.plans import ingest
from screenlens.schema import EXPORT_HEADER

HEADER = ",".join(EXPORT_HEADER)


@pytest.fixture
def folder(tmp_path):
    """Made-up export files: one of many splits, odd names and line ends, an empty one, another format."""
    rng = random.Random(2)
    long = [HEADER]
    for i in range(4000):
        row = f"{i % 9},{rng.randint(60, 190)},70,20,0,31.5,0.4,{rng.randint(21, 80)},{i % 2}"
        long.append(rng.choice([row, row, row + "\r", "", "a,b", row.replace(",", " , "), "\r" + row]))
    files = {
        "long.csv": "\n".join(long),
        "sub folder/a+b %20é.csv": f"{HEADER}\n1,2,3,4,5,6,7,8,1\n\n1,2,3,4,5,6,7,8,0\n",
        "sub folder/deep/header.csv": HEADER,
        "empty.csv": "",
        "notes.txt": f"{HEADER}\n1,1,1,1,1,1,1,1,1",
    }
    for name, text in files.items():
        path = tmp_path / "exports" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "exports"), {k: v for k, v in files.items() if k.endswith(".csv")}


@pytest.mark.parametrize("split", ["3000b", "128m"])
def test_lines_are_numbered_across_splits(spark, folder, tmp_path, split):
    path, files = folder
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        lines = folder_lines(spark, path)
        lines.write.parquet(str(tmp_path / "lines"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    saved = spark.read.parquet(str(tmp_path / "lines"))
    assert (saved.select("file", "start").distinct().count() > 20) == (split == "3000b")
    found = {(r.file_id.partition("/exports/")[2], r.line_no): r.line for r in number_lines(saved).collect()}
    expected = {
        (name, i): line for name, text in files.items() for i, line in enumerate(text.removesuffix("\n").split("\n"), 1) if text
    }
    assert found == expected


def test_rows_equal_the_ingest_of_the_same_lines(spark, folder, tmp_path):
    path, files = folder
    rows = [(k, name, i, line) for k, (name, text) in enumerate(files.items()) for i, line in enumerate(text.split("\n"), 1)]
    lines = spark.createDataFrame(rows, "file_id long, file_name string, line_no int, line string")
    lines.write.parquet(str(tmp_path / "table" / "export_lines.parquet"))
    names = list(files)
    expected = {(names[r.file_id], *r[1:]) for r in ingest.ingest_export_files(spark, str(tmp_path / "table")).collect()}
    found = ingest.ingest_csv_folder(spark, path).select("file_path", "line_no", *OUTPUT_COLUMNS).collect()
    assert len(found) == len(expected) > 2000
    assert {tuple(r) for r in found} == expected
    rejected = ingest.csv_folder_tables(spark, path)["quarantine"].collect()
    assert {(r.file_path, r.line) for r in rejected} == {("long.csv", x) for x in files["long.csv"].split("\n") if x == "a,b"}


def test_a_missing_folder_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest.ingest_csv_folder(spark, str(tmp_path / "nowhere"))
