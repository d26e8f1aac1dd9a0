"""Row filters and projections shared by the builders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_blank_artist(rows: DataFrame, artist: str = "artist") -> DataFrame:
    """Drop export lines whose artist is the empty string (nulls are dropped too)."""
    return rows.where(F.col(artist) != "")


def featured_name_kept(name: Column, strict: bool = False) -> Column:
    """Whether an artist name passes the featured-credit filter.

    Default (literal) form: keep unless the name is null or both contains
    ``feat.`` and ends with ``featuring``. Strict form: keep only names that
    contain neither ``feat.`` nor ``featuring``. Case-sensitive.
    """
    has_feat = name.contains("feat.")
    if strict:
        return name.isNotNull() & ~has_feat & ~name.contains("featuring")
    return name.isNotNull() & ~(has_feat & name.endswith("featuring"))


def filter_featured(catalog: DataFrame, strict: bool = False, name: str = "artist_name") -> DataFrame:
    return catalog.where(featured_name_kept(F.col(name), strict))


def filter_matched_plays(songplays: DataFrame) -> DataFrame:
    """Fact rows whose song and artist were both resolved."""
    return songplays.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())


def project_positions(df: DataFrame, positions) -> DataFrame:
    """Select columns by position, as a reader of header-less rows would."""
    cols = df.columns
    return df.select(*[cols[i] for i in positions])
