"""End-to-end load tests on a delivery small enough to verify by hand. Its malformed records are synthetic."""

import uuid

import pytest

from reelyard.cli import main
from reelyard.sources.web import Response
from tests.support.frames import to_multiset, read_rows, run_reference_sql, build_zip

ANIMATION = "{'id': 16, 'name': 'Animation'}"
COMEDY = "{'id': 35, 'name': 'Comedy'}"
DRAMA = "{'id': 9, 'name': 'Drama'}"
CSV_HEADER = "budget,genres,id,overview,production_companies,release_date,revenue,title,vote_average"
MOVIES_CSV = rf"""{CSV_HEADER}
300,"[{ANIMATION}, {COMEDY}]",1,"two
lines, ""quoted"" text","[{{'id': 3, 'name': 'Lamp Works'}}]",1995-10-30,1200,Tin Tale,7.7
300,"[{ANIMATION}, {COMEDY}]",1,repeat,"[{{'id': 3, 'name': 'Lamp Works'}}]",1995-12-01,1200,Tin Tale,7.7
500,"[{COMEDY}, {ANIMATION}]",2,reordered,"[{{'name': ""O'Neil Films"", 'id': 4}}]",2001-01-01,0,No Takings,5.0
1e3,[],3.0,empty lists,[],,3,Undated,6.1
29,"[{DRAMA}]",4,exact half,"[{{'id': 5, 'name': 'Studio\xa0Five'}}]",2010-13-45,20000,Half Up,4.0
/poster.jpg,"[{{'id': 77, 'name': 'Shifted'}}]",1997-08-20,shifted,False,1,,,
7,"{DRAMA}",6,short record with a bare dict
2000,"[{DRAMA}]",7,tied ratio,[],1980-02-02,6,Mercury,3.3
"""
PAGES = {
    "/wiki/Tin_Tale": Response(
        200, "<p>Intro.</p><p><i>Tin Tale</i> &amp; more.</p><p>Tin Tale again.</p>"
    ),
    "/wiki/Undated": Response(200, "<p>undated, in lower case</p>"),
    "/wiki/Mercury": Response(200, "<p>Mercury may refer to:</p>"),
    "/wiki/No_Takings": Response(404, "<p>No Takings</p>"),
    "/wiki/Half_Up": Response(410),
}


def write_delivery(folder, movies_csv):
    folder.mkdir(exist_ok=True)
    (folder / "catalog.zip").write_bytes(build_zip(("movies_metadata.csv", movies_csv)))
    (folder / "posters.tar").write_bytes(b"not an archive")
    return str(folder)


def snapshot_tables(namespace):
    return {table: to_multiset(namespace.read(table)) for table in namespace.tables()}


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    return write_delivery(tmp_path_factory.mktemp("landing"), MOVIES_CSV)


def test_cli_runs_job_by_name(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "column_quality_profile",
                awkward_dir,
                "--output",
                str(tmp_path / "profile"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 8


def test_cli_quarantines_raw_records_in_specified_warehouse(
    spark, awkward_dir, warehouse
):
    assert (
        main(
            ["run", "quarantine_bad_cells", awkward_dir, "--warehouse", warehouse.root]
        )
        == 0
    )
    invalid_record_nos = {
        row[0] for row in run_reference_sql(awkward_dir, "quarantine_bad_cells")
    }
    expected = [
        tuple(row.values())
        for row in read_rows(awkward_dir, "movie_records")
        if row["record_no"] in invalid_record_nos
    ]
    assert to_multiset(warehouse.audit.read("quarantined_records")) == to_multiset(
        expected
    )
