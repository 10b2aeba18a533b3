"""The collaboration graph: people linked by the films they share.

The graph is kept bipartite, as (film, person) edges, so a film with many
people costs one edge per person instead of one per pair.  Both algorithms
iterate DataFrame joins and aggregates and cut the lineage each round with
``checkpoint()`` into the session's checkpoint folder, so a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.session import ensure_checkpoint_dir


def film_person_edges(credits: DataFrame, cast: DataFrame) -> DataFrame:
    """Distinct (page_id, person) edges from crew names and cast actors."""
    crew = credits.select("page_id", "person")
    actors = cast.select("page_id", F.col("actor").alias("person"))
    return crew.unionByName(actors).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each person with the smallest person name of its component.

    Labels start as the person's own name.  Each round, films take the
    smallest label of their people and people the smallest label of their
    films; then every person also looks up the label of its label, which
    lies in the same component (pointer jumping), so a long chain settles
    in far fewer rounds than its length.  Rounds end when no label changes.
    Every minimum is aggregated partially before its shuffle, so a person
    in very many films costs one row per map task.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    labels = edges.select("person").distinct().select("person", F.col("person").alias("component")).checkpoint()
    while True:
        film_label = edges.join(labels, "person").groupBy("page_id").agg(F.min("component").alias("component"))
        spread = edges.join(film_label, "page_id").groupBy("person").agg(F.min("component").alias("component"))
        jumped = spread.alias("p").join(spread.alias("l"), F.col("p.component") == F.col("l.person"), "left")
        new_labels = jumped.select(
            F.col("p.person").alias("person"),
            F.least(F.col("p.component"), F.coalesce(F.col("l.component"), F.col("p.component"))).alias("component"),
        ).checkpoint()
        changed = new_labels.alias("n").join(labels.alias("o"), "person").where(
            F.col("n.component") != F.col("o.component")
        ).limit(1).count()
        labels = new_labels
        if changed == 0:
            break
    return labels


def separation_degrees(edges: DataFrame, start: str) -> DataFrame:
    """Fewest shared-film links from ``start`` to every reachable person.

    A breadth-first search: each round joins the frontier's unvisited films
    to their people and keeps those not yet reached.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    frontier = edges.where(F.col("person") == F.lit(start)).select("person").distinct()
    visited = frontier.select("person", F.lit(0).alias("degree")).checkpoint()
    seen_films = spark.createDataFrame([], "page_id long")
    frontier = visited.select("person")
    degree = 0
    while True:
        films = edges.join(frontier, "person").select("page_id").distinct().join(seen_films, "page_id", "left_anti")
        films = films.checkpoint()
        if films.limit(1).count() == 0:
            break
        degree += 1
        seen_films = seen_films.unionByName(films).checkpoint()
        reached = edges.join(films, "page_id").select("person").distinct().join(visited, "person", "left_anti")
        reached = reached.checkpoint()
        if reached.limit(1).count() == 0:
            break
        visited = visited.unionByName(reached.select("person", F.lit(degree).alias("degree"))).checkpoint()
        frontier = reached
    return visited.select("person", F.col("degree").cast("int"))
