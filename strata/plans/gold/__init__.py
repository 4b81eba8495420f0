"""Gold marts: published, query-ready tables built from silver current rows."""

from strata.plans.gold.marts import (
    build_mart,
    company_scorecard,
    engine_adoption_trends,
    franchise_performance,
    game_catalog_enriched,
    game_content_scoring,
    genre_popularity_analysis,
    localization_coverage,
    multiplayer_insights,
    platform_market_share,
    release_timeline,
)

MART_NAMES = ("company_scorecard", "engine_adoption_trends", "franchise_performance",
              "game_catalog_enriched", "game_content_scoring", "genre_popularity_analysis",
              "localization_coverage", "multiplayer_insights", "platform_market_share",
              "release_timeline")

__all__ = ["MART_NAMES", "build_mart", "company_scorecard", "engine_adoption_trends",
           "franchise_performance", "game_catalog_enriched", "game_content_scoring",
           "genre_popularity_analysis", "localization_coverage", "multiplayer_insights",
           "platform_market_share", "release_timeline"]
