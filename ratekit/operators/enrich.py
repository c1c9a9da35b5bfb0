"""Attach catalogue fields to ratings and derive the model-ready columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.functions.years import epoch_year, release_year

PREPARED_COLUMNS = ["rating_id", "user_id", "item_id", "rating", "genres", "year_release", "year_eval"]


def enrich(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Left join of ratings to the catalogue on ``item_id``.

    Ratings of films the catalogue lacks are kept with NULL title and genres;
    a film listed k times gives k rows per rating. The catalogue grows with
    the data, so the planner chooses between broadcast and a shuffle join from
    its size; a film holding many ratings is a skewed key that adaptive
    execution splits.
    """
    cols = [c for c in ratings.columns]
    return ratings.join(films.select("item_id", "title", "genres"), "item_id", "left") \
        .select(*cols, "title", "genres")


def prepare(ratings: DataFrame, films: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Model-ready ratings: enriched, with release and rating years.

    Title and time are dropped; ``keep`` names extra rating columns to carry
    along (for example ``loaded_at``). Nothing is filtered or deduplicated. Years are
    worked out before the join: once per film, and so that no title or time is shuffled.
    """
    rows = ratings.select("rating_id", "user_id", "item_id", "rating", epoch_year("rated_at").alias("year_eval"), *keep)
    catalogue = films.select("item_id", "genres", release_year("title").alias("year_release"))
    return rows.join(catalogue, "item_id", "left").select(*PREPARED_COLUMNS, *keep)


def with_years(df: DataFrame, title: str = "title", time: str = "rated_at") -> DataFrame:
    """Add ``year_release`` and ``year_eval`` from a title and an epoch time."""
    return df.withColumns({
        "year_release": release_year(F.col(title)),
        "year_eval": epoch_year(F.col(time)),
    })
