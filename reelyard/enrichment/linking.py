"""Entity linking: match each movie to its best article from the fetched pages and the dump.

An article is a candidate if its unqualified name matches the title, ignoring case and
punctuation, and its qualifier is absent, is ``(film)`` or contains the movie's year. Each evidence
rule adds or subtracts points, and the top candidate is linked if it reaches the minimum score.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    explode,
    explode_outer,
    expr,
)

from reelyard.enrichment.dump import IS_ARTICLE, NAMESAKE_KINDS, resolve_redirects
from reelyard.enrichment.pages import DISAMBIGUATION_MARKER, get_latest_pages
from reelyard.functions.lists import parse_members
from reelyard.functions.literals import quoted
from reelyard.functions.text import ARTICLE_PATH, SITE, normalize_alphanumeric, words
from reelyard.operators.frames import union_with_label
from reelyard.operators.joins import lookup_join
from reelyard.operators.ranking import latest
from reelyard.schemas import COMPANIES
from reelyard.scratch import materialize

MIN_SCORE = 3

_NO_YEAR = -1
_FILM_QUALIFIER = quoted(r"(?i) \((?:(\d{1,4}) )?film\)\z")
_YEAR = quoted(r"\b(?:18|19|20)\d\d\b")

# An article's subject is the first of these nouns that follows its opening "is a".
_FILM_NOUNS = ("film", "movie", "picture", "feature")
_NON_FILM_NOUNS = (*NAMESAKE_KINDS, "book", "soundtrack", "stage", "town")
_SUBJECT_PATTERN = quoted(
    rf"(?i)\b(?:is|was) (?:an?|the)\b[^.]*?\b({'|'.join(_FILM_NOUNS + _NON_FILM_NOUNS)})\b"
)

# Maps each rule name to its points and its SQL condition on a movie and a candidate article.
EVIDENCE_RULES = {
    "exact_title": (2, "bare_name = title"),
    "named_as_film": (2, "bare_name <> name"),
    "about_a_film": (1, f"subject IN {_FILM_NOUNS}"),
    "same_year": (3, "name_year = year OR array_contains(years, year)"),
    "same_company": (
        3,
        "exists(company_names, company -> company <> '' AND contains(text, company))",
    ),
    "same_plot": (3, "shared_rarity >= 1.5"),
    "other_year": (
        -5,
        "size(years) > 0 AND NOT exists(years, mentioned -> abs(mentioned - year) <= 1)",
    ),
    "about_a_namesake": (-10, f"subject IN {_NON_FILM_NOUNS}"),
}


def extract_page_articles(fetches: DataFrame, site: str = SITE) -> DataFrame:
    """Return the ``name``, ``url`` and full ``text`` of current pages, excluding empty and disambiguation pages."""
    pages = get_latest_pages(
        fetches.where(f"startswith(url, {quoted(site + ARTICLE_PATH)})")
    )
    path_sql = f"substr(url, {len(site + ARTICLE_PATH) + 1})"
    name_sql = f"replace(coalesce(try_url_decode(replace({path_sql}, '+', '%2B')), {path_sql}), '_', ' ')"
    articles = pages.selectExpr(
        f"{name_sql} AS name", "url", "array_join(paragraphs, ' ') AS text"
    )
    return articles.where(f"text <> '' AND NOT contains(text, {DISAMBIGUATION_MARKER})")


def collect_all_articles(
    fetches: DataFrame, dump_entries: DataFrame, site: str = SITE
) -> DataFrame:
    """Union the articles from fetched pages and the materialized ``dump_entries``, treating redirects as aliases."""
    sources = {
        "page": extract_page_articles(fetches, site),
        "dump": dump_entries.where(IS_ARTICLE).selectExpr(
            "name", "url", "abstract AS text"
        ),
        "dump_redirect": resolve_redirects(dump_entries)
        .where(IS_ARTICLE)
        .selectExpr("name", "url", "abstract AS text"),
    }
    return union_with_label("source", sources)


def link_articles(
    movies: DataFrame, articles: DataFrame, min_score: int = MIN_SCORE
) -> DataFrame:
    """Link each movie to its highest-scoring article and list the supporting ``evidence``.

    ``movies`` must be materialized and have a ``plot`` column. Movies with no candidate that reaches
    ``min_score`` are kept, with null article columns.
    """
    # Block on year: a movie joins only to articles whose name has the same year or no year.
    keyed_movies = movies.select(
        "movie_id",
        "title",
        "year",
        "plot",
        COMPANIES,
        normalize_alphanumeric("title").alias("folded_title"),
        expr(f"explode(array_compact(array(year, {_NO_YEAR}))) AS name_year"),
    )
    candidates = lookup_join(
        keyed_movies,
        materialize(_add_article_features(articles)),
        ["folded_title", "name_year"],
        "inner",
    )
    scored = _score_candidates(candidates, _compute_word_rarity(movies))
    best_matches = latest(
        scored, ["movie_id"], ["score", "source", "article", "url"]
    ).where(f"score >= {min_score}")
    return movies.select("movie_id", "title", "year").join(
        best_matches, "movie_id", "left"
    )


def _add_article_features(articles: DataFrame) -> DataFrame:
    """Add article-level features: the parsed name components, the years mentioned and the subject."""
    with_bare_name = articles.withColumn(
        "bare_name", expr(f"regexp_replace(name, {_FILM_QUALIFIER}, '')")
    )
    years_sql = (
        f"array_distinct(regexp_extract_all(replace(text, bare_name), {_YEAR}, 0))"
    )
    return with_bare_name.withColumns(
        {
            "folded_title": normalize_alphanumeric("bare_name"),
            "name_year": expr(
                f"coalesce(int(nullif(regexp_extract(name, {_FILM_QUALIFIER}), '')), {_NO_YEAR})"
            ),
            "years": expr(f"cast({years_sql} AS array<int>)"),
            "subject": expr(f"lower(regexp_extract(text, {_SUBJECT_PATTERN}))"),
        }
    ).where("folded_title <> ''")


def _compute_word_rarity(movies: DataFrame) -> DataFrame:
    """Compute each plot ``word``'s ``rarity`` (normalized IDF): 1 if it occurs in one movie, near 0 if in all."""
    doc_frequencies = (
        movies.select(explode(array_distinct(words("plot"))).alias("word"))
        .groupBy("word")
        .count()
    )
    return materialize(
        doc_frequencies.selectExpr(
            "word", f"1 - log({movies.count() + 1}, count) AS rarity"
        )
    )


def _score_candidates(candidates: DataFrame, word_rarity: DataFrame) -> DataFrame:
    row_level_rules = {
        name: expr(condition)
        for name, (_, condition) in EVIDENCE_RULES.items()
        if name != "same_plot"
    }
    flagged = candidates.withColumn(
        "company_names", parse_members(COMPANIES)["name"]
    ).withColumns(row_level_rules)
    group_columns = ["movie_id", "source", "name", "url", *row_level_rules]
    shared_words = materialize(
        flagged.select(
            *group_columns, array_intersect(words("plot"), words("text")).alias("words")
        )
    )
    with_rarity = lookup_join(
        shared_words.select(*group_columns, explode_outer("words").alias("word")),
        word_rarity,
        ["word"],
    )
    rarity_totals = with_rarity.groupBy(*group_columns).agg(
        expr("sum(rarity) AS shared_rarity")
    )
    with_evidence = rarity_totals.withColumn(
        "same_plot", expr(EVIDENCE_RULES["same_plot"][1])
    )
    score_sql = " + ".join(
        f"if({name}, {points}, 0)" for name, (points, _) in EVIDENCE_RULES.items()
    )
    evidence_sql = ", ".join(f"if({name}, '{name}', NULL)" for name in EVIDENCE_RULES)
    return with_evidence.selectExpr(
        "movie_id",
        "source",
        "name AS article",
        "url",
        f"{score_sql} AS score",
        f"array_compact(array({evidence_sql})) AS evidence",
    )
