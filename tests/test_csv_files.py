"""Test landing raw batches and ingesting external CSV files. All corrupt inputs are synthetic."""

import csv
import io
import random
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from tests.builders import at, make_batch_name, make_df, raw_row
from tests.comparing import assert_same_rows, collect_rows
from tokentrail.operators.cleaning import SERVING, clean
from tokentrail.quality.arrivals import validate_csv_files
from tokentrail.schemas import RAW_FIELDS, RAW_HEADERS
from tokentrail.sources.inbox import scan_inbox
from tokentrail.sources.raw_csv import LandingFolder

HEADERS = list(RAW_HEADERS.values())
HEADER = ",".join(HEADERS)
FRAGMENTS = [
    ",",
    '"',
    '""',
    "\\",
    "\n",
    "\r\n",
    "\r",
    " ",
    "\t",
    "#",
    "é",
    "😀",
    "﻿",
    "null",
    "a",
]


def generate_adversarial_fields(rng: random.Random) -> tuple:
    return tuple(
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(4))) or None for _ in RAW_FIELDS
    )


def test_landing_preserves_special_characters(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (make_batch_name(rng.randint(1, 3)), *generate_adversarial_fields(rng))
        for _ in range(600)
    ]
    rows += [
        (make_batch_name(1), *HEADERS),
        (make_batch_name(1), *[None] * 7),
        (make_batch_name(1), *["x" * 100_000] * 7),
    ]
    landing = LandingFolder(spark, tmp_path, rows_per_file=50)
    assert landing.land(make_df(spark, rows, "raw_trades")) == [
        make_batch_name(1),
        make_batch_name(2),
        make_batch_name(3),
    ]
    assert landing.batches() == [
        make_batch_name(1),
        make_batch_name(2),
        make_batch_name(3),
    ]
    assert len(list(tmp_path.glob("transactions_20250101_010000*.csv"))) > 3
    assert_same_rows(collect_rows(landing.read()), rows)


def test_relanding_overwrites_only_matching_batch_and_archives_old_files(
    spark, tmp_path
):
    landing = LandingFolder(spark, tmp_path, rows_per_file=1)
    other_batch_row = raw_row(file=make_batch_name(1))
    new_row = raw_row(buyer="new", file=make_batch_name(2))
    landing.land(
        make_df(
            spark,
            [other_batch_row, *[raw_row(file=make_batch_name(2))] * 3],
            "raw_trades",
        )
    )
    landing.land(make_df(spark, [new_row], "raw_trades"))
    assert_same_rows(collect_rows(landing.read()), [other_batch_row, new_row])
    assert len(list(tmp_path.glob("_replaced/*/*.csv"))) == 3


def test_empty_batch_writes_no_files(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path / "raw")
    assert landing.land(make_df(spark, [], "raw_trades")) == []
    assert landing.read().isEmpty()
    assert not list(tmp_path.rglob("*.csv"))


def test_batch_name_requires_timestamp(spark, tmp_path):
    with pytest.raises(ValueError, match="Batch names"):
        LandingFolder(spark, tmp_path).land(
            make_df(spark, [raw_row(file="a.csv")], "raw_trades")
        )


def test_read_days_filters_by_file_name_date(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path)
    batch_names = [
        make_batch_name(1, 23),
        make_batch_name(2, 0),
        make_batch_name(2, 23),
        make_batch_name(4),
    ]
    landing.land(
        make_df(spark, [raw_row(file=name) for name in batch_names], "raw_trades")
    )

    def read_file_names(start_day: int, end_day: int) -> list[str]:
        df = landing.read_days(date(2025, 1, start_day), date(2025, 1, end_day))
        return sorted(row.file_name for row in df.collect())

    assert (read_file_names(2, 2), read_file_names(3, 3), read_file_names(2, 9)) == (
        batch_names[1:3],
        [],
        batch_names[1:],
    )
    with pytest.raises(ValueError, match="before the first day"):
        read_file_names(2, 1)


def test_landing_read_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / make_batch_name(1)).write_text(
        ",".join(reversed(HEADERS)) + "\n1,2,3,4,5,6,7\n"
    )
    with pytest.raises(Py4JJavaError, match="header"):
        LandingFolder(spark, tmp_path).read().collect()


def test_cleaned_archive_is_sorted_by_time_across_files(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    timestamps = [
        f"2025-01-01 {hour:02d}:{minute:02d}:00"
        for hour in range(9)
        for minute in range(9)
    ]
    raw_df = make_df(
        spark,
        [raw_row(ts) for ts in random.Random(0).sample(timestamps, 81)],
        "raw_trades",
    )
    LandingFolder(spark, tmp_path, rows_per_file=7).archive_cleaned(
        clean(raw_df, SERVING), make_batch_name(2)
    )
    file_contents = (path.read_text() for path in sorted(tmp_path.glob("*.csv")))
    parsed_files = [list(csv.reader(content.splitlines())) for content in file_contents]
    assert all(records[0] == HEADERS for records in parsed_files)
    assert [
        record[1] for records in parsed_files for record in records[1:]
    ] == timestamps


@pytest.mark.parametrize("block_bytes", ["128m", "9k"])
def test_scan_inbox_round_trips_csv_writer_output(
    spark, settings, tmp_path, block_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": block_bytes})
    rng = random.Random(1)
    (tmp_path / "inbox").mkdir()
    expected = []
    for day, quoting in enumerate([csv.QUOTE_MINIMAL, csv.QUOTE_ALL], 1):
        records = [generate_adversarial_fields(rng) for _ in range(3000)] + [
            ('a"b' * 20_000,) * 7
        ]
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows([HEADERS, *records])
        (tmp_path / "inbox" / make_batch_name(day)).write_bytes(
            buffer.getvalue().encode("utf-8-sig")
        )
        expected += [
            (make_batch_name(day), at(f"2025-01-0{day} 01:00"), *record)
            for record in records
        ]
    records = scan_inbox(spark, str(tmp_path / "inbox"), str(tmp_path / "quarantine"))
    assert_same_rows(collect_rows(records), expected)


def test_malformed_records_and_rejected_files_are_quarantined(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / make_batch_name(1)).write_text(
        f'{HEADER}\n1,2\n\n1,2,3,4,5,6,7\n,,,,,,"cut\nx'
    )
    (tmp_path / "inbox" / make_batch_name(2)).write_text("a,b\n1,2\n")
    valid_df = scan_inbox(spark, str(tmp_path / "inbox"), str(tmp_path / "quarantine"))
    assert collect_rows(valid_df.select(*RAW_FIELDS)) == [tuple("1234567")]
    assert set(
        collect_rows(spark.read.parquet(str(tmp_path / "quarantine")).drop("part"))
    ) == {
        (make_batch_name(1), "1,2", "malformed"),
        (make_batch_name(1), ',,,,,,"cut', "malformed"),
        (make_batch_name(1), "x", "continued"),
        (make_batch_name(2), "a,b", "bad_header"),
        (make_batch_name(2), "1,2", "bad_header"),
    }


def test_special_characters_in_unquoted_fields_are_preserved(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    fields = ("\x00a", "b\uffffc", "\\", " \u2028", 'd"e', "\x00", "f\rg")
    (tmp_path / "inbox" / make_batch_name(1)).write_bytes(
        f"{HEADER}\n{','.join(fields)}".encode()
    )
    valid_df = scan_inbox(spark, str(tmp_path / "inbox"), str(tmp_path / "quarantine"))
    assert collect_rows(valid_df.select(*RAW_FIELDS)) == [fields]


def test_csv_validation_reports_status_and_counts(spark):
    sale = 'h,2025-01-01 00:00:00,Bought,"1,000.5 USDC",Bazaar,ann,1'
    expected_by_content = {
        None: ("empty", 0, 0, 0),
        "﻿\r\n\n": ("empty", 0, 0, 0),
        f"{sale}\n": ("bad_header", 0, 0, 0),
        f"{HEADER},More\n{sale}": ("bad_header", 0, 0, 0),
        f"\n{HEADER}\n\n": ("no_rows", 0, 0, 0),
        f"{HEADER}\n{sale},\n{sale}\n \n": ("damaged", 1, 2, 1),
        f'{HEADER}\n"a\n\nb",,,,,,\n"never\nclosed\n,,,,,,\n': ("damaged", 1, 1, 0),
        f"{HEADER}\r\n{sale}\r\n,,,,,,\r\n{sale}": ("ok", 3, 0, 2),
    }
    files_df = make_df(
        spark,
        [(repr(content), content) for content in expected_by_content],
        "inbox_files",
    )
    expected = [
        (repr(content), *result) for content, result in expected_by_content.items()
    ]
    assert_same_rows(collect_rows(validate_csv_files(files_df)), expected)
