from datetime import datetime

from reelyard.enrichment.pages import enrich_from_pages
from reelyard.schemas import INPUT_TABLES


def test_titles_with_same_url_are_matched_to_paragraphs_independently(spark):
    page = "<p>A_B C, first.<p>A B C and A_B_C.<p>A B C again.<p>A_B C again."
    fetches = spark.createDataFrame(
        [(1, "/wiki/A_B_C", datetime(2024, 1, 1), 200, page)],
        INPUT_TABLES["page_fetches"],
    )
    expected = {
        "A B C": "A B C and A_B_C.",
        "A_B C": "A_B C, first.",
        "A_B_C": "A B C and A_B_C.",
        "A B_C": None,
    }
    movies = spark.createDataFrame(enumerate(expected), "movie_id bigint, title string")
    enriched = enrich_from_pages(movies, fetches, site="").where("url_valid")
    assert dict(enriched.select("title", "abstract").collect()) == expected
