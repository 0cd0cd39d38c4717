"""End-to-end CLI tests, from CSV ingestion to reports and queries."""

from pathlib import Path

import pytest

from nightledger.catalog import JOBS
from nightledger.cli import main
from nightledger.plans.load import load_files
from nightledger.sources.delivery_files import read_delivery
from nightledger.sources.store import TableStore
from tests.support import collect_sorted, settings

FILES = {
    "hotels.csv": "hotel_id,name,city,state,country,star_rating,total_rooms\r\n"
    '1,"Alder, Inn",Aston,North,USA,3,1\r\n',
    "guests.csv": "guest_id,full_name,signup_date\n1,Ana Vale,2024-01-01\n",
    "room_types.csv": "room_type_id,hotel_id,type_name,base_price\n1,1,Twin,97.9\n",
    "rooms.csv": "room_id,hotel_id,room_type_id,room_number\n1,1,1,007\n",
    "bookings.csv": "booking_id,guest_id,hotel_id,room_id,booking_date,check_in_date,"
    "check_out_date,num_guests,booking_status\n"
    "1,1,1,1,2024-01-01,2024-02-01,2024-02-04,2,completed\n",
    "payments_1.csv": "payment_id,booking_id,payment_date,amount,payment_method\n"
    "1,1,2024-01-02,293.7,cash\n2,9,2024-01-02,50,cash\n",
}


@pytest.fixture
def csv_folder(tmp_path):
    csv_dir = tmp_path / "files"
    csv_dir.mkdir()
    for name, text in FILES.items():
        (csv_dir / name).write_bytes(text.encode())
    return str(csv_dir)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for group in JOBS.values() for job in group)


@pytest.mark.usefixtures("spark")
def test_load_files_then_report_and_query(csv_folder, tmp_path, capsys):
    store_dir = str(tmp_path / "store")
    report_dir = tmp_path / "revenue"
    main(["load_csv_tables", csv_folder, "--format", "delivery", "--output", store_dir])
    main(
        [
            "revenue_by_hotel",
            store_dir,
            "--format",
            "store",
            "--save-csv",
            str(report_dir),
        ]
    )
    [part] = report_dir.glob("part-*")
    assert (
        part.read_bytes() == b'hotel_id,name,total_revenue\r\n1,"Alder, Inn",293.70\r\n'
    )

    query = "SELECT csv_line, reason FROM quarantine"
    main(["sql", store_dir, "--format", "store", "--statement", query])
    assert "|2,9,2024-01-02,50,cash|orphan|" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_reads_expected_row_counts_from_manifest(csv_folder, capsys):
    Path(csv_folder, "manifest.csv").write_text(
        "path,expected_rows\nhotels.csv,1\nrooms.csv,2\n"
    )
    main(["verify_row_counts", csv_folder, "--format", "delivery"])
    [verified_line] = [
        line for line in capsys.readouterr().out.splitlines() if "true" in line
    ]
    assert verified_line.startswith("|hotels")


def test_load_validates_row_count_per_file(spark, csv_folder, tmp_path):
    counts = [("hotels.csv", 1), ("payments_1.csv", 2), ("staff.csv", 4)]
    manifest_df = spark.createDataFrame(counts, "path string, expected_rows int")
    result_df = load_files(
        spark, csv_folder, manifest_df, str(tmp_path / "store"), reports="basic"
    )
    assert collect_sorted(result_df) == [
        ("bookings", "bookings.csv", None, 1, 1, 0, False),
        ("guests", "guests.csv", None, 1, 1, 0, False),
        ("hotels", "hotels.csv", 1, 1, 1, 0, True),
        ("payments", "payments_1.csv", 2, 2, 1, 1, False),
        ("room_types", "room_types.csv", None, 1, 1, 0, False),
        ("rooms", "rooms.csv", None, 1, 1, 0, False),
        ("staff", "staff.csv", 4, 0, 0, 0, False),
    ]
    store = TableStore(spark, str(tmp_path / "store"))
    assert "bookings_by_city" in store and "frequent_guests" not in store


@pytest.mark.usefixtures("spark")
def test_runs_parameterized_report_directly_on_csv(csv_folder, capsys):
    main(["occupancy_rate_by_hotel", csv_folder, "--format", "csv", "--year", "2024"])
    assert "|0.82" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_sql_reads_published_front_desk_updates(awkward_tables, tmp_path, capsys):
    main(["cancel_bookings", awkward_tables, "--output", str(tmp_path)])
    query = """SELECT count(*) = 0 AS none_left FROM payments WHERE payment_status = 'paid'
        AND booking_id IN (SELECT booking_id FROM bookings JOIN booking_requests USING (booking_id)
            WHERE call_type = 'cancel')"""
    main(["sql", awkward_tables, "--statement", query])
    assert "|false" in capsys.readouterr().out
    main(["sql", awkward_tables, "--statement", query, "--updates", str(tmp_path)])
    assert "|true" in capsys.readouterr().out


def test_parses_records_across_file_splits_and_after_stray_quote(
    spark, tmp_path, many_partitions
):
    # Synthetic records; the stray and unclosed quotes are intentional.
    records = [
        f'{n},"two\r\nor ""three""\n\nlines"' if n % 3 else f"{n},plain"
        for n in range(300)
    ]
    records[0] = '0,a 32" tv'
    records += [
        "",
        '300,"a\n","b\n"',
        '301,"{}"'.format("\n" * 1500),
        '302,"closed"early"',
    ]
    records += ["\r\n".join(['303,"cut off', *(f"{n},after" for n in range(1200))])]
    (tmp_path / "reviews_a.csv").write_bytes(
        "\r\n".join(["\ufeffid,comment", *records]).encode()
    )
    (tmp_path / "rooms.csv").write_bytes(b'room_id\n1"\n2\n3"\n')
    (tmp_path / "roomsy.csv").write_bytes(b"x\ny\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = read_delivery(spark, str(tmp_path)).orderBy("line_id").collect()
    assert len({line.line_id for line in lines}) == len(lines)
    assert [(line.table_name, line.header_line, line.csv_line) for line in lines] == [
        *(("reviews", "id,comment", record) for record in records),
        *(("rooms", "room_id", record) for record in ['1"', "2", '3"']),
        ("", "x", "y"),
    ]
