"""Column names and schemas of the movie catalog."""

MONEY_TYPE = "decimal(20,2)"
MONEY_TOTAL_TYPE = "decimal(30,2)"
RATING_TYPE = "decimal(10,4)"
RATIO_TYPE = "decimal(18,4)"

GENRES = "genres"
COMPANIES = "production_companies"
LIST_COLUMNS = (GENRES, COMPANIES)

# Maps each list column to the column that holds its distinct member ids.
ID_SET_COLUMNS = {GENRES: "genre_ids", COMPANIES: "company_ids"}

# The raw record columns that the load uses.
RECORD_COLUMNS = (
    "id",
    "title",
    "release_date",
    "revenue",
    "budget",
    COMPANIES,
    GENRES,
    "vote_average",
)

# Schema of a staged movie.
_STAGED_TYPES = {
    "id": "bigint",
    "title": "string",
    "budget": MONEY_TYPE,
    "revenue": MONEY_TYPE,
    "year": "int",
    "vote_average": RATING_TYPE,
    GENRES: "string",
    COMPANIES: "string",
}
STAGED_COLUMNS = tuple(_STAGED_TYPES)
STAGED_SCHEMA = ", ".join(
    f"{column} {data_type}" for column, data_type in _STAGED_TYPES.items()
)

# A published movie has its value columns, followed by one combination id per list column.
MOVIE_VALUE_COLUMNS = (
    "movie_id",
    "title",
    "budget",
    "revenue",
    "budget_revenue_ratio",
    "year",
    "rating",
)
MOVIE_COLUMNS = (
    *MOVIE_VALUE_COLUMNS,
    "genres_combinations_id",
    "production_companies_combinations_id",
)

TOP_MOVIES_TABLE = "movies_top_1000"

# DDL schemas of the raw input tables in a data directory.
INPUT_TABLES = {
    "movie_records": (
        "record_no bigint, budget string, genres string, id string, original_language string, overview string,"
        " production_companies string, release_date string, revenue string, runtime string, title string,"
        " vote_average string, vote_count string"
    ),
    "movie_revisions": (
        "revision_id bigint, revised_at timestamp_ntz, received_at timestamp_ntz, budget string, genres string,"
        " id string, production_companies string, release_date string, revenue string, title string,"
        " vote_average string"
    ),
    "landing_files": "file_path string, arrived_at timestamp_ntz, content binary",
    "page_fetches": "fetch_id bigint, url string, fetched_at timestamp_ntz, status int, html string",
    "abstract_docs": "title string, url string, abstract string",
}
