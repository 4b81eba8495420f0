"""Graph jobs over the catalog: game families, ultimate owners, PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import connected_components, pagerank, resolve_roots
from strata.plans.analytics.catalog import RELATION_ARRAYS
from strata.tables import Catalog


def relation_links(games: DataFrame) -> DataFrame:
    """(src, dst): a current game to each current game in its relation lists.

    Unknown ids and self-links are dropped; repeated links appear once.
    """
    related = F.flatten(F.array(*[F.coalesce(F.col(c), F.array().cast("array<bigint>"))
                                  for c in RELATION_ARRAYS]))
    links = games.select(F.col("id").alias("src"),
                         F.explode(F.array_distinct(related)).alias("dst"))
    return (links.where(F.col("src") != F.col("dst"))
            .join(games.select(F.col("id").alias("dst")), "dst", "left_semi")
            .dropDuplicates(["src", "dst"]))


def franchise_links(franchises: DataFrame, games: DataFrame) -> DataFrame:
    """Links that connect all current games of a franchise.

    Each known title is linked to the franchise's smallest known title (a
    star), which connects the same games as linking every pair while the
    number of links stays linear in the titles.
    """
    titles = (franchises.select(F.col("id").alias("franchise"),
                                F.explode(F.array_distinct("games")).alias("game"))
              .join(games.select(F.col("id").alias("game")), "game", "left_semi"))
    centre = titles.groupBy("franchise").agg(F.min("game").alias("centre"))
    return (titles.join(centre, "franchise")
            .select(F.col("game").alias("src"), F.col("centre").alias("dst"))
            .where(F.col("src") != F.col("dst")))


def game_families_report(games: DataFrame, franchises: DataFrame) -> DataFrame:
    """(game_id, component_id, component_size) of the game family graph."""
    nodes = games.select("id")
    edges = relation_links(games).unionByName(franchise_links(franchises, games))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("id").alias("game_id"),
                                                F.col("component").alias("component_id"),
                                                "component_size")


def ultimate_parent_report(companies: DataFrame) -> DataFrame:
    """(company_id, root_company_id, depth) following parent links to the end."""
    roots = resolve_roots(companies.select("id", "parent"))
    return roots.select(F.col("id").alias("company_id"), F.col("root").alias("root_company_id"),
                        "depth")


PAGERANK_DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-10


def related_pagerank_report(games: DataFrame) -> DataFrame:
    """(game_id, rank): PageRank over links to DLCs, expansions, remakes, remasters."""
    ranks = pagerank(games.select("id"), relation_links(games), PAGERANK_DAMPING,
                     PAGERANK_TOLERANCE)
    return ranks.select(F.col("id").alias("game_id"), "rank")


def game_family_components(spark: SparkSession, root: str) -> DataFrame:
    """Families of games connected by relation links and shared franchises."""
    cat = Catalog(spark, root)
    return game_families_report(cat.current("games"), cat.current("franchises"))


def company_ultimate_parent(spark: SparkSession, root: str) -> DataFrame:
    """Each company's top-level owner and the number of steps to it."""
    return ultimate_parent_report(Catalog(spark, root).current("companies"))


def related_game_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of games over their relation links."""
    return related_pagerank_report(Catalog(spark, root).current("games"))
