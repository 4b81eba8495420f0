"""The ten gold marts of the catalog.

Each ``*_mart`` function takes silver DataFrames (current rows) and returns the
mart as a lazy plan; the job functions at the bottom take ``(spark, root)``,
read the landing folder through a ``Catalog`` and build the mart from its
current rows.

Plan notes that hold for all marts:

* Arrays of ids are exploded on the fact's own partitions; dimension lookups
  (``lookups`` entities and ``platforms`` are small, fixed tables) are joined
  without hints, so the planner broadcasts them from their scan size and AQE
  can still fall back to a shuffle join if a dimension grows.
* Aggregates are computed where the rows are, with partial (map-side)
  aggregation, so hot keys (a platform with a tenth of all releases, large
  publishers) reach their reducer pre-aggregated.
* Distinct counts with several conditions are computed in two levels
  (first per (key, member), then per key), which avoids the row expansion
  of several COUNT(DISTINCT ...) in one aggregate.
* No mart sorts its output: the result is a table keyed by ``id``; a global
  sort would add a range shuffle that a table does not keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import epoch_timestamp, md5_key, round_half_up, size_or_zero, true_flag
from strata.operators.bridge import empty_if_null, explode_ids, non_empty_or_null
from strata.tables import Catalog


def _names(dim: DataFrame, id_alias: str, name_alias: str) -> DataFrame:
    return dim.select(F.col("id").alias(id_alias), F.col("name").alias(name_alias))


# --------------------------------------------------------------------------
# company scorecard
# --------------------------------------------------------------------------

def company_scorecard_mart(involved: DataFrame, games: DataFrame, companies: DataFrame,
                           company_statuses: DataFrame, genres: DataFrame) -> DataFrame:
    """One row per company with involvement rows: roles, ratings, votes, top genre.

    Rating figures weigh each involvement row (a company twice on one game
    counts that game twice); role counts are distinct games.
    """
    ic = involved.select(F.col("company").alias("company_id"), F.col("game").alias("game_id"),
                         "developer", "publisher", "porting", "supporting")
    g = games.select(F.col("id").alias("game_id"), "rating", "aggregated_rating",
                     "total_rating", "total_rating_count", "genres")
    rows = ic.join(g, "game_id", "left")

    # Level 1: per (company, game) the role flags and the rating sums of its rows.
    per_game = rows.groupBy("company_id", "game_id").agg(
        F.max(true_flag("developer")).alias("dev"),
        F.max(true_flag("publisher")).alias("pub"),
        F.max(true_flag("porting")).alias("port"),
        F.max(true_flag("supporting")).alias("sup"),
        F.sum("rating").alias("s_user"), F.count("rating").alias("n_user"),
        F.sum("aggregated_rating").alias("s_critic"), F.count("aggregated_rating").alias("n_critic"),
        F.sum("total_rating").alias("s_total"), F.count("total_rating").alias("n_total"),
        F.sum("total_rating_count").alias("votes"),
        F.max("total_rating").alias("best"),
    )
    # Level 2: per company.
    def _mean(s: str, n: str):
        return round_half_up(F.sum(s) / F.sum(n), 2)

    roles = per_game.groupBy("company_id").agg(
        F.count("*").alias("total_games_involved"),
        F.count_if("dev").alias("games_developed"),
        F.count_if("pub").alias("games_published"),
        F.count_if("port").alias("games_ported"),
        F.count_if("sup").alias("games_supported"),
        _mean("s_user", "n_user").alias("avg_user_rating"),
        _mean("s_critic", "n_critic").alias("avg_critic_rating"),
        _mean("s_total", "n_total").alias("avg_total_rating"),
        F.sum("votes").alias("total_votes_received"),
        F.max("best").alias("best_rated_score"),
    )

    # Most frequent genre name over (row, known genre entry) pairs.
    genre_pairs = explode_ids(rows.where(F.col("genres").isNotNull()), "genres", "genre_id",
                              carry=["company_id"])
    genre_counts = (genre_pairs.join(_names(genres, "genre_id", "genre_name"), "genre_id")
                    .groupBy("company_id", "genre_name").count())
    rank = Window.partitionBy("company_id").orderBy(F.col("count").desc(),
                                                    F.col("genre_name").asc_nulls_first())
    top = (genre_counts.withColumn("rn", F.row_number().over(rank))
           .where("rn = 1").select("company_id", F.col("genre_name").alias("primary_genre")))

    c = companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"),
                         "description", "status")
    statuses = _names(company_statuses, "status", "company_status")
    return (c.join(roles, "company_id", "inner")
            .join(statuses, "status", "left")
            .join(top, "company_id", "left")
            .select(F.col("company_id").alias("id"), "company_id", "company_name",
                    "company_status", "description", "total_games_involved",
                    "games_developed", "games_published", "games_ported", "games_supported",
                    "avg_user_rating", "avg_critic_rating", "avg_total_rating",
                    F.col("total_votes_received").cast("bigint"),
                    "best_rated_score", "primary_genre"))


# --------------------------------------------------------------------------
# engine adoption trends
# --------------------------------------------------------------------------

def engine_adoption_trends_mart(games: DataFrame, engines: DataFrame,
                                platforms: DataFrame) -> DataFrame:
    """Per known engine used by a game: game count, ratings, hype, span, platforms."""
    pairs = (explode_ids(games, "game_engines", "engine_id",
                         carry=["id", "total_rating", "hypes", "first_release_date", "platforms"])
             .join(engines.select(F.col("id").alias("engine_id"),
                                  F.col("name").alias("engine_name"),
                                  F.col("description").alias("engine_description")),
                   "engine_id"))
    stats = pairs.groupBy("engine_id", "engine_name", "engine_description").agg(
        F.countDistinct("id").alias("total_games_built"),
        round_half_up(F.avg("total_rating"), 2).alias("avg_game_rating"),
        round_half_up(F.avg("hypes"), 2).alias("avg_game_hype"),
        epoch_timestamp(F.min("first_release_date")).alias("earliest_game"),
        epoch_timestamp(F.max("first_release_date")).alias("latest_game"),
    )
    # The set of platform names is bounded by the platform dimension, so a
    # map-side collect_set keeps every partial small even for a hot engine.
    plat = (explode_ids(pairs, "platforms", "platform_id", carry=["engine_id"])
            .join(_names(platforms, "platform_id", "platform_name"), "platform_id")
            .groupBy("engine_id")
            .agg(non_empty_or_null(F.sort_array(F.collect_set("platform_name")))
                 .alias("supported_platforms")))
    return (stats.join(plat, "engine_id", "left")
            .select(F.col("engine_id").alias("id"), "engine_id", "engine_name",
                    "engine_description", "total_games_built", "avg_game_rating",
                    "avg_game_hype", "earliest_game", "latest_game", "supported_platforms"))


# --------------------------------------------------------------------------
# franchise performance
# --------------------------------------------------------------------------

def franchise_performance_mart(franchises: DataFrame, games: DataFrame) -> DataFrame:
    """Per franchise with more than one known title: ratings, votes, add-ons, span."""
    pairs = explode_ids(franchises, "games", "game_id",
                        carry=[F.col("id").alias("franchise_id"),
                               F.col("name").alias("franchise_name")])
    g = games.select(F.col("id").alias("game_id"), "total_rating", "total_rating_count", "hypes",
                     "dlcs", "expansions", "first_release_date")
    agg = (pairs.join(g, "game_id").groupBy("franchise_id", "franchise_name").agg(
        F.countDistinct("game_id").alias("total_titles"),
        round_half_up(F.avg("total_rating"), 2).alias("avg_total_rating"),
        F.max("total_rating").alias("best_title_rating"),
        F.min("total_rating").alias("worst_title_rating"),
        F.sum("total_rating_count").cast("bigint").alias("total_votes"),
        round_half_up(F.avg("hypes"), 2).alias("avg_hype"),
        F.sum(size_or_zero("dlcs")).cast("bigint").alias("total_dlcs"),
        F.sum(size_or_zero("expansions")).cast("bigint").alias("total_expansions"),
        epoch_timestamp(F.min("first_release_date")).alias("first_release"),
        epoch_timestamp(F.max("first_release_date")).alias("latest_release"),
    ).where(F.col("total_titles") > 1))
    span = F.floor(F.datediff(F.col("latest_release"), F.col("first_release")) / 365)
    return agg.select(F.col("franchise_id").alias("id"), "franchise_id", "franchise_name",
                      "total_titles", "avg_total_rating", "best_title_rating",
                      "worst_title_rating", "total_votes", "avg_hype", "total_dlcs",
                      "total_expansions", "first_release", "latest_release",
                      span.cast("bigint").alias("franchise_span_years"))


# --------------------------------------------------------------------------
# game catalog
# --------------------------------------------------------------------------

# Array column of games -> the lookups entity naming its ids.
CATALOG_NAMED_ARRAYS = {
    "genres": "genres",
    "themes": "themes",
    "game_modes": "game_modes",
    "player_perspectives": "player_perspectives",
}


def game_catalog_enriched_mart(games: DataFrame, named: dict[str, DataFrame],
                               platforms: DataFrame, game_types: DataFrame,
                               game_statuses: DataFrame) -> DataFrame:
    """One row per game with named types, statuses, genres, themes, platforms, modes.

    ``named`` maps each of genres, themes, game_modes, player_perspectives to
    its (id, name) dimension.  The five id arrays are resolved in a single
    pass: every (kind, id) entry of a game becomes one row, joined once to a
    combined dimension of all named kinds, and the five name sets are
    collected in one aggregate keyed by game.
    """
    kinds = list(CATALOG_NAMED_ARRAYS) + ["platforms"]

    def tag(kind: str):
        return lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("ref"))

    tagged = F.flatten(F.array(*[
        F.transform(F.coalesce(F.col(k), F.array().cast("array<bigint>")), tag(k))
        for k in kinds]))
    entries = games.select(F.col("id").alias("game_id"),
                           F.explode(tagged).alias("e")).select("game_id", "e.kind", "e.ref")
    dim = platforms.select(F.lit("platforms").alias("kind"), F.col("id").alias("ref"), "name")
    for kind in CATALOG_NAMED_ARRAYS:
        dim = dim.unionByName(named[kind].select(F.lit(kind).alias("kind"),
                                                 F.col("id").alias("ref"), "name"))
    named = (entries.join(dim, ["kind", "ref"])
             .groupBy("game_id")
             .agg(*[F.sort_array(F.collect_set(F.when(F.col("kind") == k, F.col("name"))))
                    .alias(f"{k}_names") for k in kinds]))
    g = games.alias("g")
    out = (g.join(named, F.col("g.id") == F.col("game_id"), "left")
           .join(_names(game_types, "game_type", "game_type_name"), "game_type", "left")
           .join(_names(game_statuses, "game_status", "game_status_name"), "game_status", "left"))
    return out.select(
        F.col("g.id").alias("id"), F.col("g.id").alias("game_id"),
        F.col("name").alias("game_name"), "slug", "summary", "storyline",
        F.col("game_type_name").alias("game_type"), F.col("game_status_name").alias("game_status"),
        epoch_timestamp("first_release_date").alias("first_release_date"),
        F.col("rating").alias("user_rating"), F.col("rating_count").alias("user_rating_count"),
        F.col("aggregated_rating").alias("critic_rating"),
        F.col("aggregated_rating_count").alias("critic_rating_count"),
        "total_rating", "total_rating_count", "hypes",
        empty_if_null(F.col("genres_names")).alias("genres"),
        empty_if_null(F.col("themes_names")).alias("themes"),
        empty_if_null(F.col("platforms_names")).alias("platforms"),
        empty_if_null(F.col("game_modes_names")).alias("game_modes"),
        empty_if_null(F.col("player_perspectives_names")).alias("player_perspectives"),
        size_or_zero("dlcs").alias("dlc_count"),
        size_or_zero("expansions").alias("expansion_count"),
        size_or_zero("remakes").alias("remake_count"),
        size_or_zero("remasters").alias("remaster_count"),
        F.col("url").alias("catalog_url"),
    )


# --------------------------------------------------------------------------
# content scoring
# --------------------------------------------------------------------------

def game_content_scoring_mart(games: DataFrame, age_ratings: DataFrame,
                              organizations: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per (game, known age-rating entry) with organization and category."""
    pairs = explode_ids(games, "age_ratings", "rating_id",
                        carry=[F.col("id").alias("game_id"), F.col("name").alias("game_name"),
                               "total_rating", "total_rating_count"])
    ar = age_ratings.select(F.col("id").alias("rating_id"), "organization", "rating_category",
                            "synopsis")
    return (pairs.join(ar, "rating_id")
            .join(_names(organizations, "organization", "rating_organization"),
                  "organization", "left")
            .join(_names(categories, "rating_category", "rating_category_name"),
                  "rating_category", "left")
            .select(md5_key("game_id", "rating_id").alias("id"), "game_id", "game_name",
                    "rating_organization",
                    F.col("rating_category_name").alias("rating_category"),
                    "synopsis", "total_rating", "total_rating_count"))


# --------------------------------------------------------------------------
# genre popularity
# --------------------------------------------------------------------------

def genre_popularity_analysis_mart(games: DataFrame, genres: DataFrame,
                                   time_to_beats: DataFrame) -> DataFrame:
    """Per known genre: games, ratings, votes, hype, platform reach, hours to beat."""
    pairs = (explode_ids(games, "genres", "genre_id",
                         carry=[F.col("id").alias("game_id"), "rating", "aggregated_rating",
                                "total_rating", "rating_count", "hypes", "platforms"])
             .join(_names(genres, "genre_id", "genre_name"), "genre_id"))
    stats = pairs.groupBy("genre_id", "genre_name").agg(
        F.countDistinct("game_id").alias("total_games"),
        round_half_up(F.avg("rating"), 2).alias("avg_user_rating"),
        round_half_up(F.avg("aggregated_rating"), 2).alias("avg_critic_rating"),
        round_half_up(F.avg("total_rating"), 2).alias("avg_total_rating"),
        F.sum("rating_count").cast("bigint").alias("total_user_votes"),
        round_half_up(F.avg("hypes"), 2).alias("avg_hype"),
    )
    reach = (explode_ids(pairs, "platforms", "platform_id", carry=["genre_id"])
             .groupBy("genre_id").agg(F.countDistinct("platform_id").alias("platform_reach")))
    ttb = time_to_beats.select("game_id", "normally", "completely")
    hours = (pairs.select("genre_id", "game_id").join(ttb, "game_id")
             .groupBy("genre_id").agg(
                 round_half_up(F.avg("normally") / 3600.0, 1).alias("avg_hours_to_beat"),
                 round_half_up(F.avg("completely") / 3600.0, 1).alias("avg_hours_to_complete")))
    return (stats.join(reach, "genre_id", "left").join(hours, "genre_id", "left")
            .select(F.col("genre_id").alias("id"), "genre_id", "genre_name", "total_games",
                    "avg_user_rating", "avg_critic_rating", "avg_total_rating",
                    "total_user_votes", "avg_hype",
                    F.coalesce("platform_reach", F.lit(0)).cast("bigint").alias("platform_reach"),
                    "avg_hours_to_beat", "avg_hours_to_complete"))


# --------------------------------------------------------------------------
# localization coverage
# --------------------------------------------------------------------------

LOCALIZATION_TIERS = [(15, "Extensive (15+)"), (8, "Broad (8-14)"), (3, "Moderate (3-7)")]
LOCALIZATION_LOWEST_TIER = "Limited (1-2)"


def localization_coverage_mart(language_supports: DataFrame, support_types: DataFrame,
                               games: DataFrame) -> DataFrame:
    """Per known game with language rows: distinct languages overall and per type, tier."""
    ls = language_supports.select(F.col("game").alias("game_id"), "language",
                                  F.col("language_support_type").alias("type_id"))
    g = games.select(F.col("id").alias("game_id"), F.col("name").alias("game_name"),
                     "total_rating", "total_rating_count")
    types = _names(support_types, "type_id", "type_name")
    rows = ls.join(g, "game_id").join(types, "type_id", "left")
    # Level 1 per (game, language); the join already clusters rows by game,
    # so both levels run without another shuffle.
    per_lang = rows.groupBy("game_id", "game_name", "total_rating", "total_rating_count",
                            "language").agg(
        F.max(F.col("type_name") == "Audio").alias("audio"),
        F.max(F.col("type_name") == "Subtitles").alias("subtitles"),
        F.max(F.col("type_name") == "Interface").alias("interface"),
    )
    lang = F.col("language").isNotNull()
    per_game = per_lang.groupBy("game_id", "game_name", "total_rating",
                                "total_rating_count").agg(
        F.count("language").alias("total_languages"),
        F.count_if(lang & true_flag("audio")).alias("audio_languages"),
        F.count_if(lang & true_flag("subtitles")).alias("subtitle_languages"),
        F.count_if(lang & true_flag("interface")).alias("interface_languages"),
    )
    tier = F.lit(LOCALIZATION_LOWEST_TIER)
    for threshold, label in reversed(LOCALIZATION_TIERS):
        tier = F.when(F.col("total_languages") >= threshold, F.lit(label)).otherwise(tier)
    return per_game.select(F.col("game_id").alias("id"), "game_id", "game_name", "total_rating",
                           "total_rating_count", "total_languages", "audio_languages",
                           "subtitle_languages", "interface_languages",
                           tier.alias("localization_tier"))


# --------------------------------------------------------------------------
# multiplayer insights
# --------------------------------------------------------------------------

def multiplayer_insights_mart(modes: DataFrame, games: DataFrame,
                              platforms: DataFrame) -> DataFrame:
    """One row per multiplayer mode of a known game with flags, caps and co-op category."""
    g = games.select(F.col("id").alias("game_id"), F.col("name").alias("game_name"),
                     "total_rating", "total_rating_count", "hypes")
    m = modes.withColumnRenamed("game", "game_id").withColumnRenamed("platform", "platform_id")
    online, offline = true_flag("onlinecoop"), true_flag("offlinecoop")
    category = (F.when(online & offline, "Full Co-op")
                .when(online, "Online Only")
                .when(offline, "Offline Only")
                .otherwise("Competitive / Other"))
    return (m.join(g, "game_id")
            .join(_names(platforms, "platform_id", "platform_name"), "platform_id", "left")
            .select("id", "game_id", "game_name", "platform_name", "onlinecoop", "offlinecoop",
                    "lancoop", "campaigncoop", "splitscreen", "dropin", "onlinemax",
                    "onlinecoopmax", "offlinemax", "offlinecoopmax", "total_rating",
                    "total_rating_count", "hypes", category.alias("coop_category")))


# --------------------------------------------------------------------------
# platform market share
# --------------------------------------------------------------------------

def platform_market_share_mart(platforms: DataFrame, platform_types: DataFrame,
                               platform_families: DataFrame, games: DataFrame) -> DataFrame:
    """Every platform with its type, family, game count, mean ratings and release span."""
    pairs = explode_ids(games, "platforms", "platform_id",
                        carry=["id", "rating", "aggregated_rating", "first_release_date"])
    stats = pairs.groupBy("platform_id").agg(
        F.countDistinct("id").alias("total_games"),
        round_half_up(F.avg("rating"), 2).alias("avg_user_rating"),
        round_half_up(F.avg("aggregated_rating"), 2).alias("avg_critic_rating"),
        epoch_timestamp(F.min("first_release_date")).alias("earliest_game_release"),
        epoch_timestamp(F.max("first_release_date")).alias("latest_game_release"),
    )
    p = platforms.select(F.col("id").alias("platform_id"), F.col("name").alias("platform_name"),
                         "abbreviation", "generation", "platform_type", "platform_family")
    return (p.join(stats, "platform_id", "left")
            .join(_names(platform_types, "platform_type", "platform_type_name"),
                  "platform_type", "left")
            .join(_names(platform_families, "platform_family", "platform_family_name"),
                  "platform_family", "left")
            .select(F.col("platform_id").alias("id"), "platform_id", "platform_name",
                    "abbreviation", F.col("platform_type_name").alias("platform_type"),
                    F.col("platform_family_name").alias("platform_family"), "generation",
                    F.coalesce("total_games", F.lit(0)).cast("bigint").alias("total_games"),
                    "avg_user_rating", "avg_critic_rating", "earliest_game_release",
                    "latest_game_release"))


# --------------------------------------------------------------------------
# release timeline
# --------------------------------------------------------------------------

def release_timeline_mart(release_dates: DataFrame, games: DataFrame, platforms: DataFrame,
                          regions: DataFrame) -> DataFrame:
    """Releases per (year, month, platform name, region name) of known games."""
    rd = (release_dates.where(F.col("y").isNotNull() & (F.col("y") > 0))
          .select(F.col("game").alias("game_id"), "y", "m", "platform", "release_region"))
    g = games.select(F.col("id").alias("game_id"), "total_rating", "hypes", "total_rating_count")
    rows = (rd.join(g, "game_id")
            .join(_names(platforms, "platform", "platform_name"), "platform", "left")
            .join(_names(regions, "release_region", "region_name"), "release_region", "left"))
    out = rows.groupBy("y", "m", "platform_name", "region_name").agg(
        F.countDistinct("game_id").alias("games_released"),
        round_half_up(F.avg("total_rating"), 2).alias("avg_total_rating"),
        round_half_up(F.avg("hypes"), 2).alias("avg_hype"),
        F.sum("total_rating_count").cast("bigint").alias("total_votes"),
    )
    return out.select(md5_key("y", "m", "platform_name", "region_name").alias("id"),
                      F.col("y").alias("release_year"), F.col("m").alias("release_month"),
                      "platform_name", "region_name", "games_released", "avg_total_rating",
                      "avg_hype", "total_votes")


# --------------------------------------------------------------------------
# jobs over a landing folder
# --------------------------------------------------------------------------

def _builders(cat: Catalog) -> dict:
    games = cat.current
    lk = cat.lookup
    return {
        "company_scorecard": lambda: company_scorecard_mart(
            cat.current("involved_companies"), games("games"), cat.current("companies"),
            lk("company_statuses"), lk("genres")),
        "engine_adoption_trends": lambda: engine_adoption_trends_mart(
            games("games"), lk("game_engines"), cat.current("platforms")),
        "franchise_performance": lambda: franchise_performance_mart(
            cat.current("franchises"), games("games")),
        "game_catalog_enriched": lambda: game_catalog_enriched_mart(
            games("games"), {kind: lk(entity) for kind, entity in CATALOG_NAMED_ARRAYS.items()},
            cat.current("platforms"), lk("game_types"), lk("game_statuses")),
        "game_content_scoring": lambda: game_content_scoring_mart(
            games("games"), cat.current("age_ratings"), lk("age_rating_organizations"),
            lk("age_rating_categories")),
        "genre_popularity_analysis": lambda: genre_popularity_analysis_mart(
            games("games"), lk("genres"), cat.current("game_time_to_beats")),
        "localization_coverage": lambda: localization_coverage_mart(
            cat.current("language_supports"), lk("language_support_types"), games("games")),
        "multiplayer_insights": lambda: multiplayer_insights_mart(
            cat.current("multiplayer_modes"), games("games"), cat.current("platforms")),
        "platform_market_share": lambda: platform_market_share_mart(
            cat.current("platforms"), lk("platform_types"), lk("platform_families"),
            games("games")),
        "release_timeline": lambda: release_timeline_mart(
            cat.current("release_dates"), games("games"), cat.current("platforms"),
            lk("regions")),
    }


def build_mart(cat: Catalog, name: str) -> DataFrame:
    """One mart over the current rows of a catalog.

    ``cat`` is a landing ``Catalog`` or any object with the same ``current``
    and ``lookup`` methods, such as a catalog over published silver tables.
    """
    return _builders(cat)[name]()


def _mart_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return build_mart(Catalog(spark, root), name)
    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} mart over the landing folder ``root``."
    return job


company_scorecard = _mart_job("company_scorecard")
engine_adoption_trends = _mart_job("engine_adoption_trends")
franchise_performance = _mart_job("franchise_performance")
game_catalog_enriched = _mart_job("game_catalog_enriched")
game_content_scoring = _mart_job("game_content_scoring")
genre_popularity_analysis = _mart_job("genre_popularity_analysis")
localization_coverage = _mart_job("localization_coverage")
multiplayer_insights = _mart_job("multiplayer_insights")
platform_market_share = _mart_job("platform_market_share")
release_timeline = _mart_job("release_timeline")
