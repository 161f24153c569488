"""Tests for splittable readers with 61-byte splits. The files are synthetic, and some are deliberately malformed."""

import csv
import json
from random import Random

import pytest
from feedmill.session import override_settings
from feedmill.sources.csv_files import CsvField, CsvLayout, get_valid_records, scan_csv
from tests.helpers import assert_rows_equal

LAYOUT = CsvLayout((CsvField("a", "a"), CsvField("b", "b")), null_tokens=("NULL",))


@pytest.fixture(autouse=True)
def tiny_splits(spark):
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "61"}):
        yield


def test_preserves_quoted_newlines_across_split_boundaries(spark, tmp_path):
    rng = Random(0)
    records = [
        ["".join(rng.choices('ab,,""\r\n\n я', k=rng.randrange(9))) for _ in "ab"]
        for _ in range(150)
    ]
    records[70:70] = [["a", "b"], ["spans many splits" + "\n\nx,y" * 60, "z" * 200]]
    with (tmp_path / "large.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([[], ["a", "b"], *records[:9], [], *records[9:]])
    result_df = get_valid_records(scan_csv(spark, str(tmp_path), LAYOUT)).select(
        "record_no", "a", "b"
    )
    assert_rows_equal(
        result_df, [(record_no, *record) for record_no, record in enumerate(records, 1)]
    )


def test_accepts_quote_in_unquoted_field_and_rejects_unclosed_quote(spark, tmp_path):
    (tmp_path / "odd.csv").write_text(
        'a,b\n5" disk,x\n"two\nlines",y\nz,"cut\n' + "off" * 30 + "\n1,2\n"
    )
    result_df = (
        scan_csv(spark, str(tmp_path), LAYOUT)
        .filter("NOT is_header")
        .select("record_no", "a", "problem")
    )
    rejected_rows = [(3, text, "unclosed_quote") for text in ("z", "off" * 30, "1")]
    assert_rows_equal(
        result_df, [(1, '5" disk', None), (2, "two\nlines", None), *rejected_rows]
    )
