"""Tests for CSV reading against a character-by-character reference parser. The malformed files are synthetic."""

from __future__ import annotations

import itertools
import random

import pyarrow.parquet as pq
import pytest

from marketlake.cleaning.tables import REVIEWS
from marketlake.functions.cells import MISSING_MARKERS
from marketlake.jobs.bronze import ingest_deliveries
from marketlake.operators.frames import from_rows
from marketlake.queries.ingest import csv_scan, guarded_ingest
from marketlake.sources.bronze import Batch, read_latest, nullify_missing_markers
from marketlake.sources.csv_files import (
    PART_ROW,
    SOURCE_PART,
    inspect_csv,
    read_csv,
    write_csv,
)
from marketlake.sources.deliveries import extract_records, parse_files
from marketlake.sources.logs import INGESTION_LOG
from tests.support import assert_same_rows, sample_dir, values, work_done, write_file


def parse(text):
    """Parse CSV text into records, or return None if a quoted field is unterminated."""
    records = []
    fields = [""]
    in_quotes = False
    pos = 0
    record_start = 0
    field_start, text = 0, text.removeprefix("\ufeff")
    while pos <= len(text):
        lookahead = text[pos : pos + 2]
        if in_quotes and not lookahead:
            return None
        if in_quotes and lookahead == '""':
            fields[-1] += '"'
            pos += 1
        elif lookahead[:1] == '"' and (in_quotes or pos == field_start):
            in_quotes = not in_quotes
        elif not in_quotes and lookahead[:1] == ",":
            fields.append("")
            field_start = pos + 1
        elif not in_quotes and (lookahead[:1] in ("", "\n") or lookahead == "\r\n"):
            records += [fields] if pos > record_start else []
            pos += lookahead == "\r\n"
            fields = [""]
            record_start = pos + 1
            field_start = pos + 1
        else:
            fields[-1] += lookahead[0]
        pos += 1
    return records


def expected_parse_result(content):
    records = parse(content) if content is not None else None
    if not records or any(len(record) > len(records[0]) for record in records):
        return "FAILED", [], []
    return "SUCCESS" if records[1:] else "SKIPPED", records[0], records[1:]


def expected_records(contents, columns):
    for file_id, content in contents.items():
        _, header, body = expected_parse_result(content)
        for record_number, record in enumerate(body, 1):
            fields = map(dict(reversed(list(zip(header, record)))).get, columns)
            yield file_id, record_number, *(
                None if field in MISSING_MARKERS else field for field in fields
            )


def make_source_files(spark, contents):
    rows = [
        (file_id, f"file-{file_id % 3}.csv", content)
        for file_id, content in contents.items()
    ]
    return from_rows(spark, rows, "file_id BIGINT, file_name STRING, content STRING")


@pytest.fixture(scope="module")
def random_files():
    rng = random.Random(8)
    headers = [
        "",
        "review_id,order_id\n",
        '\ufeff"order_id",x,review_id,order_id\r\n',
        "\n\nreview_id,a,b,c,d\n",
    ]
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "b ",
        "NA",
        "\\",
        "\U0001f600",
        '"q,\n"',
    ]
    texts = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(14)))
        for _ in range(3000)
    ]
    long_field_csv = 'review_id\n"' + 'say ""hi"",\r\n' * 30_000 + '"' + "x\r" * 30_000
    return dict(enumerate([None, "", "\ufeff", long_field_csv, *texts]))


def test_random_deliveries_match_reference_parser(spark, random_files):
    columns = ["review_id", "order_id", "absent"]
    actual_df = extract_records(
        parse_files(make_source_files(spark, random_files)), columns
    )
    assert_same_rows(actual_df.collect(), expected_records(random_files, columns))


def test_bronze_ingestion_loads_only_valid_files_and_is_idempotent(
    spark, lake, random_files
):
    batch = Batch.start()
    for _ in range(2):
        statuses_df = ingest_deliveries(
            make_source_files(spark, random_files), lake, REVIEWS, batch
        )
    expected = [
        (
            file_id,
            expected_parse_result(content)[0],
            len(expected_parse_result(content)[2]),
        )
        for file_id, content in random_files.items()
    ]
    assert values(statuses_df, "file_id", "status", "rows_ingested") == expected
    assert statuses_df.filter(
        "(status = 'SUCCESS') != (error_message IS NULL)"
    ).isEmpty()
    bronze_rows = values(
        read_latest(spark, f"{lake.bronze}/reviews_deliveries"),
        "file_id",
        "record_number",
        "order_id",
    )
    assert_same_rows(bronze_rows, expected_records(random_files, ["order_id"]))
    assert_same_rows(
        values(INGESTION_LOG.read(spark, lake), "status", "rows_ingested"),
        [row[1:] for row in expected],
    )


def test_sample_review_files_match_reference_parser(spark):
    data_dir = sample_dir("sf0.1")
    contents = {
        row["file_id"]: row["content"]
        for row in pq.read_table(f"{data_dir}/review_files.parquet").to_pylist()
    }
    assert_same_rows(
        csv_scan(spark, data_dir).collect(), expected_records(contents, REVIEWS.columns)
    )
    statuses = dict(values(guarded_ingest(spark, data_dir), "file_id", "status"))
    assert statuses == {
        file_id: expected_parse_result(content)[0]
        for file_id, content in contents.items()
    }


def test_validation_and_parsing_of_files_on_disk_match_reference_parser(
    spark, configure, tmp_path, random_files
):
    """Use 16-byte input splits so that most records and fields cross a split boundary."""
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16",
            "spark.sql.files.maxPartitionNum": "16",
        }
    )
    contents = dict(itertools.islice(random_files.items(), 4, 1200))
    for file_id, content in contents.items():
        write_file(tmp_path / str(file_id), content)
    inspection = inspect_csv(spark, [str(tmp_path)])
    valid_files_df = inspection.verdicts.filter("defect IS NULL")
    expected = [
        (file_id, *expected_parse_result(content))
        for file_id, content in contents.items()
    ]
    assert values(
        valid_files_df.selectExpr(
            "int(substring_index(file, '/', -1))", "header", "records"
        )
    ) == [
        (file_id, header, len(body))
        for file_id, status, header, body in expected
        if status != "FAILED"
    ]

    columns, file_id = [
        "review_id",
        "order_id",
        "absent",
    ], f"int(substring_index({SOURCE_PART}, ' ', 1))"
    record_number = (
        f"row_number() OVER (PARTITION BY {file_id} ORDER BY {SOURCE_PART}, {PART_ROW})"
    )
    actual_df = nullify_missing_markers(inspection.rows(columns)).selectExpr(
        file_id, record_number, *columns
    )
    assert_same_rows(actual_df.collect(), expected_records(contents, columns))


@pytest.fixture(params=["128m", "64"], ids=["whole files", "split files"])
def read(spark, configure, request):
    """Return a CSV reader that preserves source order. The 64-byte variant often splits files mid-field."""
    configure({"spark.sql.files.maxPartitionBytes": request.param})

    def read_records(path, declared_columns=()):
        df = read_csv(spark, str(path), declared_columns).rows.orderBy(
            SOURCE_PART, PART_ROW
        )
        return [list(row) for row in df.drop(SOURCE_PART, PART_ROW).collect()]

    return read_records


@pytest.mark.parametrize(
    "breaks", [["\n", "\r\n", "\n\n", "\r"], []], ids=["line breaks", "single lines"]
)
def test_round_trip_preserves_values_and_row_order(spark, tmp_path, read, breaks):
    rng = random.Random(6)
    tokens = [
        '"',
        ",",
        " ",
        "\\",
        "#",
        "\0",
        "\uffff",
        "\ufeff",
        "é\U0001f600",
        "word",
        '","',
        *breaks,
    ]
    rows = [
        [
            "".join(rng.choices(tokens, k=rng.choice([0, 1, 3, 40]))) or None
            for _ in "abc"
        ]
        for _ in range(40)
    ]
    write_csv(
        from_rows(spark, rows, "a STRING, b STRING, c STRING").coalesce(3),
        str(tmp_path / "source.csv"),
    )
    assert read(tmp_path / "source.csv") == rows


def test_irregular_csv_columns_are_resolved_by_header_name(tmp_path, read):
    text = '\ufeffextra,"b",a\r\n1,5" disk,"x\r\ny"\r\n\r\n2,short\r\n3,"",last'
    assert read(write_file(tmp_path / "source.csv", text), ["a", "b", "absent"]) == [
        ["x\r\ny", '5" disk', "1"],
        [None, "short", "2"],
        ["last", None, "3"],
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('a,b\n1,"ab"cd\n', [["1", "abcd"]]),
        ('a,b\n"1\n","ab"cd\n', [["1\n", "abcd"]]),
        ("a,b\n1,x\r\n2,y\r\n", [["1", "x"], ["2", "y"]]),
        ("a,b,a\n1,2,3\n", [["1", "2"]]),
        ('\n"x\ny",b,a\n1,2,3\n"x\ny",b,a\n', [["3", "2", "1"], ["a", "b", "x\ny"]]),
        ('a,b\n1,"looks like\n2,a record\n"\n', [["1", "looks like\n2,a record\n"]]),
    ],
)
def test_parsing_is_consistent_across_split_sizes_and_line_endings(
    tmp_path, read, text, expected
):
    assert read(write_file(tmp_path / "source.csv", text), ["a", "b"]) == expected


def test_only_multiline_records_are_shuffled_and_splits_stay_fixed(
    spark, configure, tmp_path
):
    rng = random.Random(1)
    rows = [
        (str(key), rng.randbytes(100).hex() + "\n" * (key % 100 == 0))
        for key in range(20_000)
    ]
    text = "a,b\n" + "".join(f'{key},"{value}"\n' for key, value in rows)
    configure({"spark.sql.files.maxPartitionBytes": "256k"})
    with work_done(spark) as metrics:
        source = read_csv(spark, write_file(tmp_path / "large.csv", text))
        configure({"spark.sql.files.maxPartitionBytes": "100k"})
        assert values(source.rows, "a", "b") == sorted(rows)
    assert (
        0 < metrics["shuffled_bytes"] < len(text) / 10
        and source.rows.select(SOURCE_PART).distinct().count() > 10
    )


def test_unclosed_quote_does_not_merge_remaining_lines(spark, tmp_path):
    inspection = inspect_csv(
        spark,
        [
            write_file(
                tmp_path / "source.csv", 'a,b\n1,"never closed\n' + "2,x\n" * 1000
            )
        ],
    )
    assert (
        inspection.texts.count() == 1002
        and "inside a quoted field" in inspection.verdicts.first().defect
    )


def test_long_records_are_validated_without_truncation(spark, tmp_path):
    comment = 'a "long", comment\n' * 100_000
    record = '1,"' + comment.replace('"', '""') + '"'
    path = write_file(tmp_path / "short.csv", f"a,b,c\n{record}\n{record}\n")
    assert (
        values(read_csv(spark, path).rows, "a", "b", "c") == [("1", comment, None)] * 2
    )
    with pytest.raises(Exception, match="more fields"):
        read_csv(spark, write_file(tmp_path / "wide.csv", f"a,b,c\n{record},3,4\n"))


@pytest.mark.parametrize(
    ("parts", "cause"),
    [
        ([""], "no header"),
        (["a,b\n1,2\n1,2,3\n"], "more fields"),
        (['a,b\n"1\n",2,3\n'], "more fields"),
        (['a,b\n1,2\n"cut off\nhere'], "inside a quoted field"),
        (['a,b\n1,"never closed\n2,x\n3,y\n'], "inside a quoted field"),
        (["a,b\n1,2\n", "b,a\n1,2\n"], "header"),
        (['a,b\n"1\n",2\n', "b,a\n1,2\n"], "header"),
    ],
)
def test_malformed_source_raises(tmp_path, read, parts, cause):
    for index, text in enumerate(parts):
        write_file(tmp_path / "source.csv" / f"part-{index}.csv", text)
    with pytest.raises(Exception, match=cause):
        read(tmp_path / "source.csv")
