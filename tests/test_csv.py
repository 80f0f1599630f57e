"""Tests for reading CSV files. The malformed files are synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import make_df, sort_rows, collect_sorted_rows
from tollbook.schema import LONG, STRING, build_schema
from tollbook.sources.csv_files import read_csv
from tollbook.sources.csv_text import (
    parse_header,
    parse_records,
    split_records,
    filter_valid_records,
)
from tollbook.sources.releases import batch_label, download_files, release_batches

SCHEMA = build_schema(id=LONG, note=STRING)


def files(spark, *contents):
    rows = [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents)
    ]
    return make_df(spark, rows, build_schema(file_id=LONG, content=STRING))


csv_text_strategy = st.lists(
    st.sampled_from(["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\r\n"]),
    max_size=25,
).map("".join)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(csv_text_strategy, min_size=40, max_size=40))
def test_split_records_matches_stdlib_csv_reader(spark, contents):
    expected = [
        (file_id, record_number, fields)
        for file_id, content in enumerate(contents)
        for record_number, fields in enumerate(
            filter(None, csv.reader(io.StringIO(content, newline="")))
        )
        if record_number > 0
    ]
    assert collect_sorted_rows(
        split_records(files(spark, *contents)), "file_id", "record_number", "fields"
    ) == sort_rows(expected)


def test_quoted_fields_missing_values_and_short_records(spark):
    content = '\N{BYTE ORDER MARK}ID,note\r\n1,"a, ""b""\nc"\r\n\r\n2,NA\n"3.0","n/a"\n4, NA\n5'
    assert collect_sorted_rows(
        filter_valid_records(parse_records(files(spark, content), SCHEMA)), "id", "note"
    ) == [
        (1, 'a, "b"\nc'),
        (2, None),
        (3, None),
        (4, " NA"),
        (5, None),
    ]


def test_extra_fields_and_unclosed_quotes_are_rejected_with_raw_text(spark):
    records_df = parse_records(
        files(spark, 'id,note\n1,a,\n2,b\n3,"open\n4,d\n'), SCHEMA
    )
    assert collect_sorted_rows(records_df, "record_number", "rejected") == [
        (1, "1,a,"),
        (2, None),
        (3, '3,"open\n4,d\n'),
    ]


def test_parses_long_field_with_many_escaped_quotes(spark):
    note = 'x"\n,' * 200_000
    content = 'id,note\n1,"' + note.replace('"', '""') + '"\n'
    assert collect_sorted_rows(
        filter_valid_records(parse_records(files(spark, content), SCHEMA)), "note"
    ) == [(note,)]


def test_empty_files_have_no_header_or_records(spark):
    empty_files_df = files(spark, "", "\r\n\n", "\N{BYTE ORDER MARK}")
    assert (
        collect_sorted_rows(empty_files_df.select(parse_header(F.col("content"))))
        == [([],)] * 3
    )
    assert split_records(empty_files_df).isEmpty()


def test_read_csv_uses_per_file_headers_and_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "deaths_a,deaths_b,active,day\n1,2,true,2022-01-01\n"
    )
    (tmp_path / "b.csv").write_text("DEATHS_B,deaths_a,active,day\nNA,3,False,\n")
    df = read_csv(spark, str(tmp_path / "*.csv"))
    assert df.dtypes == [
        ("deaths_a", "bigint"),
        ("deaths_b", "double"),
        ("active", "boolean"),
        ("day", "string"),
    ]
    assert collect_sorted_rows(df) == [
        (1, 2.0, True, "2022-01-01"),
        (3, None, False, None),
    ]


def test_read_csv_matches_parse_records(spark, tmp_path):
    content = '\N{BYTE ORDER MARK}ID,note,NOTE\r\n1,"a, ""b""\nc\\",x\r\n\r\n2,NA\r\n"3.0","n/a"\r\n4, NA\r\n5'
    (tmp_path / "a b.csv").write_bytes(content.encode())
    parsed_df = filter_valid_records(parse_records(files(spark, content), SCHEMA))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), schema=SCHEMA)
    ) == collect_sorted_rows(parsed_df, "id", "note")


@pytest.mark.parametrize("record", ["2,b,c", "3,4,,9", "3,4,", "3,4,true", '3,"open'])
def test_read_csv_fails_on_malformed_record_by_default(spark, tmp_path, record):
    (tmp_path / "a.csv").write_text(f"id,note\n1,a\n{record}\n")
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), schema=SCHEMA, skip_malformed=True)
    ) == [(1, "a")]
    with pytest.raises(Exception, match="a record of a.csv has more fields"):
        read_csv(spark, str(tmp_path), schema=SCHEMA).collect()


def test_derives_file_names_and_batch_labels_from_year_and_months(spark):
    assert release_batches(23, [1, 2]) == {
        "events_v23_0_1.csv": "23_1",
        "events_v23_0_2.csv": "23_2",
    }
    assert release_batches(21) == {"events_v21_01_21_12.csv": "21_full"}
    labels = (
        release_batches(23, [10], "a.b")
        | release_batches(21, None, "a.b")
        | {"axb_v23_0_1.csv": None}
    )
    names_df = spark.createDataFrame([(name,) for name in labels], "name string")
    assert (
        dict(names_df.select("name", batch_label(F.col("name"), "a.b")).collect())
        == labels
    )


def test_download_logs_files_and_reports_failed_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n1\n")
    log_df = download_files(spark, [(tmp_path / "a.csv").as_uri()])
    assert collect_sorted_rows(log_df, "folder", "file_name", "content") == [
        (tmp_path.as_uri(), "a.csv", "id\n1\n")
    ]
    with pytest.raises(Exception, match="b.csv failed 2 times"):
        download_files(spark, [(tmp_path / "b.csv").as_uri()])


def test_failed_download_is_retried_once(spark):
    responses = [None, b"id\n1\n"]
    log_df = download_files(
        spark, ["https://example.org/a.csv"], fetch=lambda url: responses.pop(0)
    )
    assert collect_sorted_rows(log_df, "file_name", "content") == [("a.csv", "id\n1\n")]
