"""Column types of the landing tables.

Text formats carry no types, and what one delivery happens to hold may suggest
others than the next one needs: a rating of 80 looks like a whole number, an
empty list like a list of texts.  So known columns are read with these types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STAMPS = "created_at bigint, updated_at bigint, checksum string"

COLUMNS: dict[str, str] = {
    "games": "id bigint, name string, slug string, summary string, storyline string, url string, "
             "game_type bigint, game_status bigint, first_release_date bigint, rating double, "
             "rating_count bigint, aggregated_rating double, aggregated_rating_count bigint, "
             "total_rating double, total_rating_count bigint, hypes bigint, genres array<bigint>, "
             "themes array<bigint>, platforms array<bigint>, game_modes array<bigint>, "
             "player_perspectives array<bigint>, game_engines array<bigint>, age_ratings array<bigint>, "
             "dlcs array<bigint>, expansions array<bigint>, remakes array<bigint>, "
             f"remasters array<bigint>, {_STAMPS}",
    "release_dates": "id bigint, game bigint, platform bigint, release_region bigint, date bigint, "
                     f"y bigint, m bigint, human string, date_format bigint, status bigint, {_STAMPS}",
    "popularity_primitives": "id bigint, game_id bigint, popularity_type bigint, "
                             "external_popularity_source bigint, value double, calculated_at bigint, "
                             f"{_STAMPS}",
    "language_supports": f"id bigint, game bigint, language bigint, language_support_type bigint, {_STAMPS}",
    "involved_companies": "id bigint, company bigint, game bigint, developer boolean, publisher boolean, "
                          f"porting boolean, supporting boolean, {_STAMPS}",
    "companies": "id bigint, name string, slug string, description string, country bigint, status bigint, "
                 f"start_date bigint, change_date bigint, parent bigint, url string, {_STAMPS}",
    "game_time_to_beats": "id bigint, game_id bigint, hastily bigint, normally bigint, completely bigint, "
                          f"count bigint, {_STAMPS}",
    "multiplayer_modes": "id bigint, game bigint, platform bigint, campaigncoop boolean, dropin boolean, "
                         "lancoop boolean, offlinecoop boolean, onlinecoop boolean, splitscreen boolean, "
                         "splitscreenonline boolean, offlinecoopmax bigint, offlinemax bigint, "
                         "onlinecoopmax bigint, onlinemax bigint, checksum string",
    "age_ratings": "id bigint, organization bigint, rating_category bigint, synopsis string, "
                   "rating_content_descriptions array<bigint>, checksum string",
    "franchises": f"id bigint, name string, slug string, url string, games array<bigint>, {_STAMPS}",
    "platforms": "id bigint, name string, abbreviation string, alternative_name string, slug string, "
                 "generation bigint, platform_family bigint, platform_type bigint, summary string, "
                 f"{_STAMPS}",
    "lookups": "entity string, id bigint, name string, description string, created_at bigint, "
               "updated_at bigint",
}


def declared_schema(table: str | None, found: T.StructType) -> T.StructType:
    """The columns that ``table`` declares, then those that were only found."""
    declared = T.StructType.fromDDL(COLUMNS[table]) if table in COLUMNS else T.StructType()
    return T.StructType([*declared.fields, *(f for f in found.fields if f.name not in declared.names)])
