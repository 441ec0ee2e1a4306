"""Test jobs on small synthetic inputs against hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from reelyard.jobs import get_jobs_by_name
from tests.support.awkward import URL_PREFIX
from tests.support.frames import to_multiset, write_tables


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(name, *job_args, **tables):
        return to_multiset(
            get_jobs_by_name()[name](
                spark,
                write_tables(tmp_path_factory.mktemp("data"), **tables),
                *job_args,
            )
        )

    return run_job


def day(month, day_of_month=1):
    return datetime(2024, month, day_of_month)


def make_list_text(*member_ids):
    return repr(
        [{"id": member_id, "name": f"Name {member_id}"} for member_id in member_ids]
    )


def make_export(*records):
    return [
        record | {"record_no": record_no} for record_no, record in enumerate(records, 1)
    ]


def make_revisions(*revisions, first_id=1):
    return [
        {
            "revision_id": revision_id,
            "revised_at": revised_at,
            "received_at": revised_at,
        }
        | fields
        for revision_id, (revised_at, fields) in enumerate(revisions, first_id)
    ]


def make_fetch_log(*fetches):
    return [
        {
            "fetch_id": fetch_id,
            "url": URL_PREFIX + page_name,
            "fetched_at": fetched_at,
            "status": status,
            "html": html,
        }
        for fetch_id, (page_name, fetched_at, status, html) in enumerate(fetches)
    ]


def test_catalog_changes(run):
    first = {"id": "1", "title": "One", "budget": "10", "revenue": "40"}
    second = {"id": "2", "budget": "5"}
    revisions = make_revisions(
        (day(2), first | {"id": "1.0", "title": None, "budget": "20"}),
        (day(1), first | {"revenue": "1"}),
        (day(1), second | {"budget": "6"}),
        (day(2), second | {"budget": "5.00"}),
        (day(1), {"id": "3", "budget": "3", "revenue": "2"}),
    )
    assert run(
        "catalog_changes",
        movie_records=make_export(first, second),
        movie_revisions=revisions,
    ) == to_multiset(
        [
            (1, "changed", "title,budget", Decimal("0.25"), Decimal("0.5")),
            (3, "added", None, None, Decimal("1.5")),
        ]
    )


def test_movie_money_history(run):
    movie = {"id": "1", "budget": "10", "revenue": "40"}
    revisions = make_revisions(
        (day(1), movie | {"title": "Only renamed"}),
        (day(2), movie | {"budget": "99"}),
        (day(2), movie | {"revenue": None}),
        (day(3), movie),
        (day(2), {"id": "2"}),
    )
    actual = run(
        "movie_money_history",
        movie_records=make_export(movie | {"budget": "7"}, movie),
        movie_revisions=revisions,
    )
    assert actual == to_multiset(
        [
            (1, 1, 10, 40, Decimal("0.25"), None, day(2)),
            (1, 2, 10, None, None, day(2), day(3)),
            (1, 3, 10, 40, Decimal("0.25"), day(3), None),
            (2, 1, None, None, None, day(2), None),
        ]
    )


def test_monthly_top_ratio_includes_months_without_financial_changes(run):
    movie = {"id": "1", "budget": "1", "revenue": "1"}
    revisions = make_revisions(
        (day(1), movie),
        (day(2), movie | {"budget": "2"}),
        (day(3), movie | {"budget": "2"}),
    )
    assert run(
        "monthly_top_ratio", movie_records=make_export(movie), movie_revisions=revisions
    ) == to_multiset(
        [
            (date(2024, 1, 31), 1, 1, 1),
            (date(2024, 2, 29), 1, 1, 2),
            (date(2024, 3, 31), 1, 1, 2),
        ]
    )


def test_record_reconciliation(run):
    records = make_export(
        {"id": "1", "budget": "1000", "release_date": "1999-01-01", "genres": "[]"},
        {"id": "1.0", "budget": "1e3", "release_date": "1999-05-05", "vote_count": "3"},
        {"id": "2", "genres": make_list_text(4, 5)},
        {"id": "2", "genres": make_list_text(5, 4)},
        {"id": "2", "genres": make_list_text(5, 4)},
        {"id": "m3"},
    )
    assert run("record_reconciliation", movie_records=records) == to_multiset(
        [
            (1, 1, "loaded", 1),
            (2, 1, "repeat", 1),
            (3, 2, "conflict", 3),
            (4, 2, "conflict", 4),
            (5, 2, "repeat", 4),
        ]
        + [(6, None, "no_id", None)]
    )


def test_company_yearly_share(run):
    movies = [
        (2000, 50, [1, 2]),
        (2000, 20, [3]),
        (2000, 30, []),
        (2001, 8, [1, 1]),
        (2001, 0, [2]),
        (2002, 5, [2]),
    ]
    records = [
        {
            "id": str(movie_id),
            "release_date": str(year),
            "revenue": str(revenue),
            "production_companies": make_list_text(*company_ids),
        }
        for movie_id, (year, revenue, company_ids) in enumerate(movies)
    ]
    assert run(
        "company_yearly_share", movie_records=make_export(*records)
    ) == to_multiset(
        [
            (2000, 1, 50, 0.5, 1, None),
            (2000, 2, 50, 0.5, 1, None),
            (2000, 3, 20, 0.2, 3, None),
        ]
        + [(2001, 1, 8, 1.0, 1, 50), (2002, 2, 5, 1.0, 1, None)]
    )


def test_resolve_ambiguous_titles(run):
    movies = [
        ("Sol", "1980"),
        ("Sol", "1990"),
        ("Luna", None),
        ("Mars", "2000"),
        (None, "2000"),
    ]
    fetches = make_fetch_log(
        ("Sol_(1980_film)", day(1), 200, "<p>No mention."),
        ("Sol_(1990_film)", day(1), 404, "<p>Sol"),
        ("Sol_(film)", day(1), 200, "<p>Intro.<p>Sol shines."),
        ("Luna", day(1), 200, "<p>Luna wanes."),
        ("Mars", day(1), 200, "<p>Mars may refer to:"),
    )
    records = make_export(
        *(
            {"id": str(movie_id), "title": title, "release_date": year}
            for movie_id, (title, year) in enumerate(movies)
        )
    )
    assert run(
        "resolve_ambiguous_titles", movie_records=records, page_fetches=fetches
    ) == to_multiset(
        [
            (0, "Sol", 1980, "year", f"{URL_PREFIX}Sol_(1980_film)", None),
            (1, "Sol", 1990, "film", f"{URL_PREFIX}Sol_(film)", "Sol shines."),
            (2, "Luna", None, "plain", f"{URL_PREFIX}Luna", "Luna wanes."),
            (3, "Mars", 2000, "none", None, None),
            (4, None, 2000, "none", None, None),
        ]
    )
