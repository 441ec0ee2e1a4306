"""Tests for importing plain CSV and XML files, using synthetic data."""

import pytest

from reelyard.cli import main
from reelyard.schemas import RECORD_COLUMNS
from reelyard.sources.plain_files import read_dump, read_export
from reelyard.sources.tables import read_table
from tests.support.awkward import to_csv, generate_edge_case_tables
from tests.support.frames import to_multiset, gzip_compress


def test_export_round_trip_preserves_records_and_order(spark, tmp_path):
    columns = [*RECORD_COLUMNS, "overview"]
    records = [
        {column: row.get(column) or None for column in columns}
        for row in generate_edge_case_tables()["movie_records"]
    ]
    records[0]["overview"] = 'two\nlines, "quoted" back\\slash '
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "1.csv").write_text(
        to_csv(records[:9], "\n"), encoding="utf-8"
    )
    (tmp_path / "export" / "2.csv.gz").write_bytes(
        gzip_compress(to_csv(records[9:], "\n"))
    )

    assert (
        main(["import", "movie_records", str(tmp_path / "export"), str(tmp_path)]) == 0
    )
    imported_df = read_table(spark, str(tmp_path), "movie_records").select(
        "record_no", "runtime", *columns
    )
    assert to_multiset(imported_df) == to_multiset(
        (record_no, None, *record.values())
        for record_no, record in enumerate(records, 1)
    )


def test_read_export_handles_bom_crlf_and_short_records(spark, tmp_path):
    text = f'\ufeff{",".join(RECORD_COLUMNS)}\r\n1,"One, Two",,,,,,7.5\r\n2,Short\r\n'
    (tmp_path / "export.csv").write_bytes(text.encode())
    records_df = read_export(spark, str(tmp_path / "export.csv")).select(
        "id", "title", "vote_average"
    )
    assert to_multiset(records_df) == to_multiset(
        [("1", "One, Two", "7.5"), ("2", "Short", None)]
    )


def test_read_export_rejects_missing_required_column(spark, tmp_path):
    (tmp_path / "export.csv").write_text("id,title\n1,One\n")
    with pytest.raises(ValueError, match="lacks release_date"):
        read_export(spark, str(tmp_path / "export.csv"))


def test_read_dump_returns_one_row_per_document(spark, tmp_path):
    dump = """<feed>
        <doc><title>Encyclopedia: R&amp;D</title><url>there</url><links><url>not this</url></links></doc>
        <doc><title>Été</title><abstract>Summer.</abstract></doc>
    </feed>"""
    (tmp_path / "abstract.xml.gz").write_bytes(gzip_compress(dump))
    documents_df = read_dump(spark, str(tmp_path / "abstract.xml.gz"))
    assert to_multiset(documents_df) == to_multiset(
        [("Encyclopedia: R&D", "there", None), ("Été", None, "Summer.")]
    )
