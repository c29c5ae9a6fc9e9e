"""The CSV export parser against a line-by-line parser written from the rules."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from screenlens.operators.ingest import OUTPUT_COLUMNS, accepted_rows, parse_export_lines, rejected_lines
from screenlens.schema import DOUBLE_FEATURES, EXPORT_HEADER, EXPORT_LINES, LABEL

WHITESPACE = " \t\r\n\f\v"


def brute_force(lines: pd.DataFrame):
    """(accepted {(file_id, line_no): values}, rejected {(file_id, line_no)}) by plain Python."""
    names = {k.lower(): v for k, v in EXPORT_HEADER.items()}
    headers = {}
    for r in lines[lines.line_no == 1].itertuples():
        text = r.line.removesuffix("\r").removeprefix("﻿")
        cols = [names.get(t.strip(WHITESPACE).lower()) for t in text.split(",")]
        ok = len(cols) == len(OUTPUT_COLUMNS) and sorted(c or "" for c in cols) == sorted(OUTPUT_COLUMNS)
        headers[r.file_id] = cols if ok else None
    accepted, rejected = {}, set()
    for r in lines[lines.line_no > 1].itertuples():
        text = r.line.removesuffix("\r")
        if text.strip(WHITESPACE) == "":
            continue
        key = (r.file_id, r.line_no)
        cols = headers.get(r.file_id)
        fields = [t.strip(WHITESPACE) for t in text.split(",")]
        if cols is None or len(fields) != len(cols):
            rejected.add(key)
            continue
        row, bad = {}, False
        for c, token in zip(cols, fields):
            if token.lower() in ("", "na", "nan", "null"):
                row[c] = None
                continue
            try:
                if c in DOUBLE_FEATURES:
                    if not all(ch in "0123456789.eE+-" for ch in token):
                        raise ValueError(token)
                    row[c] = float(token)
                else:
                    if not token.lstrip("+-").isdigit() or not token[0] in "+-0123456789":
                        raise ValueError(token)
                    row[c] = int(token)
                    if c == LABEL and row[c] not in (0, 1):
                        raise ValueError(token)
            except ValueError:
                bad = True
        if bad:
            rejected.add(key)
        else:
            accepted[key] = tuple(row[c] for c in OUTPUT_COLUMNS)
    return accepted, rejected


def _same(a, b) -> bool:
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and (
            b is None or (isinstance(b, float) and math.isnan(b))
        )
    return a == b


def check(spark, lines_pdf: pd.DataFrame) -> None:
    lines = spark.createDataFrame(lines_pdf, EXPORT_LINES)
    parsed = parse_export_lines(lines)
    got = {(r["file_id"], r["line_no"]): tuple(r[c] for c in OUTPUT_COLUMNS) for r in accepted_rows(parsed).collect()}
    got_rejected = {(r["file_id"], r["line_no"]) for r in rejected_lines(parsed).collect()}
    want, want_rejected = brute_force(lines_pdf)
    assert got_rejected == want_rejected
    assert set(got) == set(want)
    for k, v in want.items():
        assert all(_same(a, b) for a, b in zip(got[k], v)), (k, got[k], v)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_parser_matches_brute_force_on_tables(spark, folder, request):
    path = f"{request.getfixturevalue(folder)}/export_lines.parquet"
    check(spark, pd.read_parquet(path))


def test_parser_on_odd_lines(spark):
    # Made-up export files for the test: each line exercises one rule.
    header = "Pregnancies,Glucose,BloodPressure,SkinThickness,Insulin,BMI,DiabetesPedigreeFunction,Age,Outcome"
    shuffled = "﻿outcome, age, bmi, glucose, pregnancies, insulin, skinthickness, bloodpressure, diabetespedigreefunction"
    rows = [
        (1, "a.csv", 1, header + "\r"),
        (1, "a.csv", 2, "1,100,70,20,0,30.5,0.5,33,1\r"),
        (1, "a.csv", 3, ""),
        (1, "a.csv", 4, "   "),
        (1, "a.csv", 5, " 2 , NA ,nan, , null,31.0,0.4,40,0"),
        (1, "a.csv", 6, "3,?,70,20,0,30.5,0.5,33,1"),
        (1, "a.csv", 7, '4,120,70,20,0,"32,5",0.5,33,1'),
        (1, "a.csv", 8, "5,120,70"),
        (1, "a.csv", 9, "6,120,70,20,0,30.5,0.5,33,2"),
        (1, "a.csv", 10, "7,120,70,20,0,30.5,0.5,33,"),
        (1, "a.csv", 11, "7,120,70,20,0,30.5,0.5,33,"),
        (1, "a.csv", 12, "8,120.5,70,20,0,30.5,0.5,33,1"),
        (2, "b.csv", 2, "1,0,0,0,0,0,0,0,0"),
        (2, "b.csv", 1, shuffled),
        (3, "c.csv", 2, "1,100,70,20,0,30.5,0.5,33,1"),
        (4, "d.csv", 1, "Pregnancies,Glucose"),
        (4, "d.csv", 2, "1,100"),
    ]
    pdf = pd.DataFrame(rows, columns=["file_id", "file_name", "line_no", "line"])
    check(spark, pdf)
    lines = spark.createDataFrame(pdf, EXPORT_LINES)
    ok = {(r["file_id"], r["line_no"]) for r in accepted_rows(parse_export_lines(lines)).collect()}
    assert ok == {(1, 2), (1, 5), (1, 10), (1, 11), (2, 2)}
