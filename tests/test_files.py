"""Tests for reading and loading raw files. All flights and malformed lines are synthetic."""

import gzip
from pathlib import Path

import pytest

from delaylab.plans import ingest, sql
from delaylab.schema import FIELD_NAMES, FIELDS, HEADER
from delaylab.sources import flight_table, lines
from delaylab.sources.flight_files import read_flights
from delaylab.sources.flight_table import FlightTable
from delaylab.sources.inference import infer_schemas, read_csv
from tests.odd_tables import as_line, make_valid_flights, write_csv
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    physical_plan,
    collect_rows,
    settings,
)

FLIGHTS = make_valid_flights(60)


def to_expected_rows(file_name, flights):
    return [(file_name, *(row[name] for name in FIELD_NAMES)) for row in flights]


def test_read_flights_accepts_file_directory_glob_or_list(spark, tmp_path):
    csv_path = write_csv(tmp_path / "a b+c%41.csv", FLIGHTS[:3])
    gzip_path = tmp_path / "1988.csv.gz"
    gzip_path.write_bytes(
        gzip.compress("\r\n".join([HEADER, as_line(FLIGHTS[3])]).encode())
    )
    csv_rows = to_expected_rows("a b+c%41.csv", FLIGHTS[:3])
    gzip_rows = to_expected_rows(gzip_path.name, FLIGHTS[3:4])

    assert_rows_equal(read_flights(spark, csv_path), csv_rows)
    assert_rows_equal(read_flights(spark, f"{tmp_path}/*.gz"), gzip_rows)
    assert_rows_equal(read_flights(spark, str(tmp_path)), csv_rows + gzip_rows)
    assert_rows_equal(
        read_flights(spark, [csv_path, str(gzip_path)]), csv_rows + gzip_rows
    )


def test_invalid_utf8_bytes_affect_only_their_field(spark, tmp_path):
    line = as_line(FLIGHTS[0] | {"tail_num": "T\xe4\xe6"})
    (tmp_path / "old.csv").write_bytes(f"{HEADER}\n{line}\n".encode("latin-1"))
    assert_rows_equal(
        read_flights(spark, str(tmp_path)),
        to_expected_rows("old.csv", [FLIGHTS[0] | {"tail_num": "T\ufffd\ufffd"}]),
    )


def test_file_with_missing_line_breaks_yields_first_record(spark, tmp_path):
    path = write_csv(
        tmp_path / "glued.csv", [], damaged=[(as_line(FLIGHTS[0]) + ",") * 50_000]
    )
    assert_rows_equal(
        read_flights(spark, path), to_expected_rows("glued.csv", FLIGHTS[:1])
    )


def test_file_split_across_partitions_has_single_header(spark, tmp_path):
    path = write_csv(
        tmp_path / "long.csv", [*FLIGHTS, FLIGHTS[0] | {"flight_num": "x"}]
    )
    expected_schemas = collect_rows(infer_schemas(spark, path, "NA"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        assert_rows_equal(
            read_flights(spark, path),
            to_expected_rows("long.csv", [*FLIGHTS, FLIGHTS[0] | {"flight_num": None}]),
        )
        assert_rows_equal(infer_schemas(spark, path, "NA"), expected_schemas)


@pytest.mark.parametrize("job", [ingest.read_flight_files, ingest.infer_file_schemas])
def test_file_written_in_parts_is_read_as_one_file(spark, odd_dir, monkeypatch, job):
    monkeypatch.setattr(lines, "LINES_PER_PART", 25)
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql.load_sql(job.__name__))


def test_large_file_is_written_in_bounded_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lines, "LINES_PER_PART", 1_000)
    lines_df = spark.range(10_000).selectExpr(
        "'long.csv' AS file_name", "id AS line_no", "string(id) AS line_text"
    )
    lines.write_files(lines_df, str(tmp_path))

    parts = [part.read_text().splitlines() for part in tmp_path.glob("*/part=*/part-*")]
    assert all(part[0] == "0" and len(part) < 1_200 for part in parts)
    assert sorted(int(line) for part in parts for line in part[1:]) == list(
        range(1, 10_000)
    )


def test_null_value_option_determines_inferred_types(spark, tmp_path):
    path = write_csv(
        tmp_path / "flights.csv", [FLIGHTS[0], FLIGHTS[1] | {"dep_time": None}]
    )
    assert dict(read_csv(spark, path).dtypes)["DepTime"] == "string"
    assert dict(read_csv(spark, path, null_value="NA").dtypes)["DepTime"] == "int"


def test_non_csv_files_and_unmatched_quotes_do_not_drop_fields(spark, tmp_path, caplog):
    write_csv(
        tmp_path / "flights.csv",
        [FLIGHTS[0] | {"tail_num": '"N12'}],
        damaged=["," * 1_100_000],
    )
    (tmp_path / "notes.txt").write_text(
        "About these files, in short\n" + "More to say\n" * 200_000
    )
    df = read_csv(spark, str(tmp_path), "NA")
    assert df.columns == [field.header for field in FIELDS]
    assert_rows_equal(
        df.select("TailNum", "Dest"), [('"N12', FLIGHTS[0]["dest"]), (None, None)]
    )
    assert "notes.txt" in caplog.text


def test_same_file_name_in_different_directories_loads_both_files(spark, tmp_path):
    paths = [
        write_csv(tmp_path / year / "ontime.csv", FLIGHTS[:n])
        for year, n in (("2007", 5), ("2008", 7))
    ]
    for name, locations in {"apart": [*paths, paths], "together": [paths]}.items():
        table = FlightTable(spark, f"{tmp_path}/{name}")
        for location in locations:
            table.load(location)
        assert_rows_equal(
            table.flights(), to_expected_rows("ontime.csv", FLIGHTS[:5] + FLIGHTS[:7])
        )


def test_read_without_schema_detects_header_and_returns_all_records(spark, small_dir):
    df = ingest.read_files_without_schema(spark, small_dir)
    expected_sql = f"SELECT origin, dest FROM ({sql.load_sql('shared/parsed_lines')}) WHERE origin <> 'Origin'"
    assert df.columns == [field.header for field in FIELDS]
    assert_rows_equal(
        df.filter("Origin <> 'Origin'").select("Origin", "Dest"),
        connect_duckdb(small_dir).sql(expected_sql).fetchall(),
    )


@pytest.mark.parametrize("max_skipped_files", [flight_table.MAX_SKIPPED_FILES, 0])
def test_each_file_is_loaded_exactly_once_across_batches(
    spark, tmp_path, monkeypatch, max_skipped_files
):
    monkeypatch.setattr(flight_table, "MAX_SKIPPED_FILES", max_skipped_files)
    table = FlightTable(spark, f"{tmp_path}/table")
    write_csv(tmp_path / "files" / "a.csv", FLIGHTS[:5])
    table.load(
        write_csv(
            tmp_path / "files" / "b.csv",
            FLIGHTS[:2] * 2,
            damaged=["1987,10", "", HEADER],
        )
    )
    table.load(f"{tmp_path}/files")
    table.load(f"{tmp_path}/files")

    assert_rows_equal(
        table.flights(),
        to_expected_rows("a.csv", FLIGHTS[:5])
        + to_expected_rows("b.csv", FLIGHTS[:2] * 2),
    )
    assert_rows_equal(
        table.quarantine(),
        [("b.csv", "wrong_width", "1987,10"), ("b.csv", "extra_header", HEADER)],
    )
    assert (
        "flight_year"
        in physical_plan(table.flights().filter("flight_year = 2007")).split(
            "PartitionFilters"
        )[1]
    )


def test_failed_load_commits_nothing_and_can_be_retried(spark, tmp_path):
    table = FlightTable(spark, f"{tmp_path}/table")
    csv_path = Path(write_csv(tmp_path / "files" / "a.csv", FLIGHTS))
    gzip_path = tmp_path / "files" / "b.csv.gz"
    gzip_bytes = gzip.compress(csv_path.read_bytes())

    gzip_path.write_bytes(gzip_bytes[:-200])
    with pytest.raises(Exception, match="b.csv.gz"):
        table.load(f"{tmp_path}/files")
    assert table.flights().isEmpty()

    gzip_path.write_bytes(gzip_bytes)
    table.load(f"{tmp_path}/files")
    assert_rows_equal(
        table.flights(),
        to_expected_rows("a.csv", FLIGHTS) + to_expected_rows("b.csv.gz", FLIGHTS),
    )


def test_loaded_files_are_not_reread(spark, tmp_path):
    table = FlightTable(spark, f"{tmp_path}/table")
    new_path = Path(write_csv(tmp_path / "files" / "new.csv", FLIGHTS))
    old_path = tmp_path / "files" / "old.csv.gz"
    old_path.write_bytes(gzip.compress(new_path.read_bytes()))
    table.load(str(old_path))

    old_path.write_bytes(b"no longer readable")
    table.load(f"{tmp_path}/files")
    assert table.flights().count() == 2 * len(FLIGHTS)
