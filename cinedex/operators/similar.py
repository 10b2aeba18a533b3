"""Films that share the most people with each film."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinedex.session import stored

# Films that one task compares with as many others.
BLOCK = 40_000
# People on more films of a block than this are kept as a mark for each film, others as a list of their films.
BUSY = 200


def _compare(k: int, busy: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Finds for each film of one block the ``k`` films of another that share the most people with it."""

    def best(films: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if films.empty or others.empty:
            return pd.DataFrame({"page_id": [], "other": [], "n_shared": []})
        others = others.sort_values("page_id")
        ids = others["page_id"].to_numpy()
        people = np.concatenate(others["people"].to_list())
        places = np.repeat(np.arange(len(ids)), others["people"].map(len))
        order = np.argsort(people, kind="stable")
        known, starts = np.unique(people[order], return_index=True)
        number = np.min_scalar_type(int(films["people"].map(len).max()))
        own = {page_id: at for at, page_id in enumerate(ids.tolist())}
        marks, listed = {}, {}
        for person, at in zip(known.tolist(), np.split(places[order], starts[1:])):
            if len(at) > busy:
                marks[person] = np.zeros(len(ids), number)
                marks[person][at] = 1
            else:
                listed[person] = at

        found = []
        for page_id, people in zip(films["page_id"].tolist(), films["people"]):
            shared = np.zeros(len(ids), number)
            for person in people.tolist():
                if person in marks:
                    shared += marks[person]
                elif person in listed:
                    shared[listed[person]] += 1
            shared[own.get(page_id, [])] = 0
            missing = k
            for n in range(int(shared.max()), 0, -1):
                # Places follow the ids, so the first of equals are the best.
                at = np.flatnonzero(shared == n)[:missing]
                found.append((np.full(len(at), page_id), ids[at], np.full(len(at), n)))
                missing -= len(at)
                if not missing:
                    break
        columns = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pd.DataFrame(dict(zip(("page_id", "other", "n_shared"), columns)))

    return best


def similar_films(people: DataFrame, k: int = 10, busy: int = BUSY, block: int = BLOCK) -> DataFrame:
    """For each film the ``k`` others with the most people in common: page_id, rank, similar_page_id, n_shared.

    ``people`` has distinct (page_id, person).  A few people are on a large part
    of all films, so a join by person would give a row for nearly every pair of
    films.  Instead films are dealt into blocks of about ``block``, and every two
    blocks are compared in a task of their own, which counts the shared people
    of its pairs in memory and returns the best ``k`` of each film.
    """
    several = people.groupBy("person").agg(F.count("*").alias("n")).where("n > 1")
    numbers = stored(several.select("person", F.monotonically_increasing_id().alias("number")), "people-numbers")
    films = people.join(numbers, "person").groupBy("page_id").agg(F.collect_list("number").alias("people"))
    films = stored(films, "film-people")
    blocks = max(1, -(-films.count() // block))
    dealt = films.withColumn("block", F.pmod(F.xxhash64("page_id"), F.lit(blocks)))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    pair = ["mine", "theirs"]
    # A task for each pair of blocks, as the work is much larger than the rows.
    mine = dealt.select("page_id", "people", F.col("block").alias("mine"), every.alias("theirs")).repartition(blocks**2, *pair)
    theirs = dealt.select("page_id", "people", every.alias("mine"), F.col("block").alias("theirs")).repartition(blocks**2, *pair)
    pairs = mine.groupBy(*pair).cogroup(theirs.groupBy(*pair))
    found = pairs.applyInPandas(_compare(k, busy), "page_id long, other long, n_shared long")
    order = Window.partitionBy("page_id").orderBy(F.desc("n_shared"), "other")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("page_id", F.col("rank").cast("int"), F.col("other").alias("similar_page_id"), "n_shared")
