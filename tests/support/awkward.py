"""Small edge-case input tables with many ties, duplicates, nulls, hot keys and malformed values.

All data is synthetic, including the corrupted text and files.
"""

import csv
import html
import io
import random
from datetime import datetime, timedelta
from urllib.parse import quote

from tests.support.frames import gzip_compress, build_zip

URL_PREFIX = "https://encyclopedia.example/wiki/"

TITLES = [
    *["Untitled"] * 8,
    "Tin Tale",
    "Tin_Tale",
    "tin tale!",
    "TIN-TALE",
    " Tin Tale ",
    "Who? Me",
    "100% Wool",
    "A+B*C~D",
    "L'Été & <Co>",
    'Say "Hi"',
    "夜の🎬",
    "\uff21 wide",
    "Straße",
    "The Long Grey Staircase",
    "Xy",
    "...",
    "NA",
    "",
    None,
]
AMOUNTS = [
    "0",
    "0",
    "100",
    "100",
    "2500",
    "29",
    "20000",
    "1496",
    "10000000",
    "3",
    "-7",
    "1e3",
    "1.5e+06",
    " 12 ",
    ".5",
    "5.",
    "0.005",
    "-0.004",
    "99999999999999999",
    "1e30",
    "$5",
    "1,200",
    "inf",
    "nan",
    None,
]
DATES = [
    "1999-05-05",
    "1999-12-31",
    "2000-01-01",
    "2001",
    "2002-13-45",
    " 2015 -1",
    "2016-02-02",
    "0001-01-01",
    "0",
    "TBA",
    "12/03/1999",
    "-5-5",
    "99999999999",
    "NULL",
    None,
]
RATINGS = ["7.7", "0", "0.0", "6.66665", "65", "7,5", "1e7", "N/A", None]
EMPTY_OR_MALFORMED_LISTS = [
    "[]",
    "[ ]",
    "[None]",
    "[1, 'a']",
    "{'id': 9, 'name': 'Drama'}",
    "False",
    "[{'id': 9",
    "list([])",
    "NaN",
    None,
]
NAMES = [
    "Drama",
    "O'Neil",
    'The "A" Team',
    "Studio\xa0Five",
    "Part: 'id': 3",
    "back\\xslash",
    "",
    "Éclair",
    "eclair",
]
HTTP_STATUSES = [200, 200, 200, 200, 200, 304, 404, 429, 503, None]

# Chosen so that timestamps fall around the DST gap in the test session's time zone.
_START_TIME = datetime(2024, 3, 10, 1, 30)


def _generate_member_list(rng, ids):
    if rng.random() < 0.2:
        return rng.choice(EMPTY_OR_MALFORMED_LISTS)
    members = [
        {"id": member_id, "name": NAMES[member_id % len(NAMES)]}
        for member_id in rng.choices(ids, k=rng.randint(1, 3))
    ]
    edge_cases = [
        None,
        {"name": "No id"},
        {"id": ids[0]},
        {"name": "Renamed", "id": ids[1], "x": True},
        {"id": 2**31},
    ]
    text = repr(members + rng.sample(edge_cases, rng.random() < 0.15))
    return rng.choice([text] * 8 + [f" {text} ", text[:-1] + ",]"])


def _generate_movie_fields(rng):
    movie_id = rng.choice([7, rng.randint(1, 90), rng.randint(1, 90)])
    company_ids = rng.choice(
        [
            [1000, 1000, 1001, 1002],
            [2000 + 2 * movie_id, 2002 + 2 * movie_id],
            [5000 + movie_id] * 2,
        ]
    )
    edge_case_ids = [
        f"{movie_id}.0",
        f" {movie_id}",
        f"{movie_id}.5",
        "m1",
        None,
        str(2**63 - 1),
    ]
    return {
        "id": rng.choice([str(movie_id)] * 12 + edge_case_ids),
        "title": rng.choice(TITLES),
        "budget": rng.choice(AMOUNTS),
        "revenue": rng.choice(AMOUNTS),
        "release_date": rng.choice(DATES),
        "vote_average": rng.choice(RATINGS),
        "genres": _generate_member_list(rng, [4, 4, 7, 11, -3]),
        "production_companies": _generate_member_list(rng, company_ids),
    }


def _generate_movie_records(rng):
    records = []
    for index in range(220):
        plot = " ".join(
            rng.choices(
                ["ghost", "harbor", "wedding", "robot", "the", "inheritance"], k=5
            )
        )
        record = _generate_movie_fields(rng) | {"runtime": "90", "vote_count": "3"}
        record["overview"] = rng.choice([plot, plot, "?", "NA", None])
        records += [record, record | {"vote_count": "4"}, record | {"genres": "[]"}][
            : rng.choice([1, 1, 2, 3])
        ]
        if index % 30 == 0:
            head = {column: record[column] for column in ("id", "budget", "genres")}
            shifted_companies = f"[{{'id': {70 + index % 60}, 'name': 'Shifted'}}]"
            tail = {
                "id": "1997-08-20",
                "genres": shifted_companies,
                "release_date": "6.1",
            }
            records += [
                head,
                head,
                tail
                | {"production_companies": "Lost Title", "original_language": "44"},
            ]
    numbered_records = [
        record | {"record_no": 3 * index + rng.randint(0, 2)}
        for index, record in enumerate(records)
    ]
    return rng.sample(numbered_records, len(numbered_records))


def _generate_movie_revisions(rng):
    revisions = []
    for revision_id in range(150):
        revised_at = _START_TIME + timedelta(minutes=20 * rng.randint(0, 40))
        timestamps = {
            "revised_at": revised_at,
            "received_at": revised_at + timedelta(days=rng.randint(0, 3)),
        }
        amount_overrides = rng.choice([{}, {"budget": "100", "revenue": None}])
        revisions += [
            _generate_movie_fields(rng)
            | amount_overrides
            | timestamps
            | {"revision_id": revision_id}
        ] * rng.choice([1, 1, 2])
    return rng.sample(revisions, len(revisions))


def _generate_page_html(rng, title):
    name = html.escape(title)
    link = html.escape(title.replace(" ", "_"))
    return rng.choice(
        [
            f"<p>Intro.</p><P class='a>b'><i>{name}</i>&nbsp;is a  film.<sup>[1]</sup>\n</p><p>{name} again.</p>",
            f"<p>{name} is a film. It is long.<div>outside",
            f"<script>'<p>{name}</p>'</script><!-- <p>{name} --><p>One<p><p>{name} &amp;amp; more, unclosed",
            f'<p>{name} may refer to:<ul><li><a href="/wiki/{link}_(film)#x">a</a><A HREF=/wiki/Other_(1999_film)>b</ul>',
            f"<p>{name} is a film.</p><p>It may refer to: <a href='/wiki/Else_(novel)'>c</a></p>",
            "<p>Something else</p>",
            "",
            None,
        ]
    )


def _generate_page_fetches(rng):
    fetches = []
    for fetch_id in range(170):
        title = rng.choice(TITLES) or "Nobody"
        page_name = (
            title + rng.choice(["", "", "", " (film)", " (1999 film)", " (1 film)"])
        ).replace(" ", "_")
        fetch = {
            "fetch_id": fetch_id,
            "url": URL_PREFIX
            + rng.choice([page_name, quote(page_name, safe="~:,()!/")]),
            "fetched_at": _START_TIME
            + timedelta(days=rng.choice([0, 0, 1, 60]), minutes=30 * rng.randint(0, 3)),
            "status": rng.choice(HTTP_STATUSES),
            "html": _generate_page_html(rng, title),
        }
        fetches += [fetch] * rng.choice([1, 1, 3])
    return rng.sample(fetches, len(fetches))


def _generate_abstract_docs(rng):
    documents = []
    for title in [
        *filter(None, TITLES[6:]),
        "The Long Grey Staircases",
        "Tin Tale (film)",
        "Tin Tale (novel)",
    ] * 2:
        abstracts = [
            f"{title} is a film.",
            f"{title} is",
            f"{title} may refer to:",
            "#REDIRECT [[Step 3]]",
            "",
            None,
        ]
        url = rng.choice([URL_PREFIX + quote(title), URL_PREFIX + "z", None])
        if title != "The Long Grey Staircase" and rng.random() < 0.7:
            documents.append(
                (rng.choice(["Encyclopedia: ", ""]) + title, url, rng.choice(abstracts))
            )
    redirects = {f"Step {step}": f"Step {step + 1}" for step in range(11)}
    redirects |= {
        "Self": "Self",
        "Ping": "Pong",
        "Pong": "Ping",
        "Into": "Ping",
        "Lost": "Nowhere",
        "To lost": "Lost",
    }
    documents += [
        (name, None, f"#REDIRECT [[{target}]] [[Other]]")
        for name, target in redirects.items()
    ]
    documents += [("Step 11", "end", "The end.")]
    documents += [
        ("Cut", None, "#REDIRECT [[Step 1"),
        ("To cut", None, "#REDIRECT [[Cut]]"),
    ]
    return [dict(zip(("title", "url", "abstract"), document)) for document in documents]


def to_csv(records, line_terminator="\r\n"):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(records[0]), lineterminator=line_terminator)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def to_xml(documents):
    def render_element(tag, content):
        return "" if content is None else f"<{tag}>{content}</{tag}>"

    children = (
        "".join(
            render_element(tag, text and html.escape(text)) for tag, text in doc.items()
        )
        for doc in documents
    )
    return render_element(
        "feed", "\n".join(render_element("doc", content) for content in children)
    )


def _generate_landing_files(rng):
    def generate_csv(line_terminator="\n"):
        columns = rng.sample(list(_generate_movie_fields(rng)), 8)
        records = [_generate_movie_fields(rng) for _ in range(25)]
        return to_csv(
            [{column: record[column] for column in columns} for record in records],
            line_terminator,
        )

    csv_name = "movies_metadata.csv"
    files = {
        "a/catalog.zip": build_zip(
            ("x/", ""),
            (f"x/{csv_name}", generate_csv()),
            (csv_name, "old"),
            (csv_name, generate_csv("\r\n")),
            ("NOTES", ""),
        ),
        "b b/catalog.v2.zip": build_zip(
            ("../up/.hidden", "1"),
            ("inner.zip", build_zip((csv_name, generate_csv()))),
            (csv_name, "id\n1\n"),
        ),
        f"c/{csv_name}.gz": gzip_compress("\ufeff" + generate_csv()),
        f"d/{csv_name}.gz": gzip_compress(generate_csv()) + gzip_compress("7,short\n"),
        f"e/{csv_name}.gz": gzip_compress(generate_csv())[:-9],
        f"f/{csv_name}.gz": gzip_compress(generate_csv() + '"open'),
        f"g/old_{csv_name}.gz": gzip_compress(generate_csv()),
        "h/wiki-abstract.xml.gz": gzip_compress(
            to_xml(_generate_abstract_docs(rng) + [{"url": "no title"}])
        ),
        "i/dumps.zip": build_zip(
            ("abstract.xml", to_xml(_generate_abstract_docs(rng))),
            ("cut-abstract.xml", "<feed><doc/>"),
        ),
        "j/catalog.ZIP": build_zip((csv_name, generate_csv())),
        "j/empty.gz": b"",
        "j/readme.txt": b"hello",
        "j/.zip": b"",
        "READY": b"",
    }
    arrived_at = _START_TIME + timedelta(hours=1)
    return [
        {"file_path": path, "arrived_at": arrived_at, "content": data}
        for path, data in files.items()
    ]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    return {
        "movie_records": _generate_movie_records(rng),
        "movie_revisions": _generate_movie_revisions(rng),
        "page_fetches": _generate_page_fetches(rng),
        "abstract_docs": _generate_abstract_docs(rng),
        "landing_files": _generate_landing_files(rng),
    }
