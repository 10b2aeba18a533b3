"""Find the terms of a dictionary that a fuzzy value or a pattern can match, without reading them all.

* Two strings within two edits: cut one into three pieces, and at least one
  piece stands unchanged in the other, at most as many places off as there are
  edits.  So close strings are found by joining pieces (:func:`close_strings`).
* A pattern's literal text must occur in every term it matches.  So the terms
  are found by the rarest of its three-character runs (:func:`holding`) and
  then tested.

Both give exactly what a comparison with every term would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.session import stored

MOST_EDITS = 2
PIECES = MOST_EDITS + 1
GRAM = 3
# Marks around a term, so that runs also tell how terms begin and end.
START, END = "\u0002", "\u0003"


# ------------------------------------------------------------------- edits


def _piece_start(length: Column, number: Column) -> Column:
    return F.floor(length * number / PIECES).cast("int")


def _pieces(text: Column) -> Column:
    """The pieces of a string: its length, the piece's number and the piece."""

    def piece(number: Column) -> Column:
        start, end = _piece_start(F.length(text), number), _piece_start(F.length(text), number + 1)
        return F.struct(F.length(text).alias("length"), number.alias("number"), F.substring(text, start + 1, end - start).alias("piece"))

    return F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), piece)


def _places(text: Column, edits: Column) -> Column:
    """Every piece that a string within ``edits`` of ``text`` may share with it."""

    def of_length(length: Column) -> Column:
        def of_number(number: Column) -> Column:
            start = _piece_start(length, number)
            size = _piece_start(length, number + 1) - start
            starts = F.filter(F.sequence(start - edits, start + edits), lambda at: (at >= 0) & (at + size <= F.length(text)))
            return F.transform(
                starts, lambda at: F.struct(length.alias("length"), number.alias("number"), F.substring(text, at + 1, size).alias("piece"))
            )

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), of_number))

    lengths = F.sequence(F.greatest(F.length(text) - edits, F.lit(0)), F.length(text) + edits)
    return F.array_distinct(F.flatten(F.transform(lengths, of_length)))


def close_strings(wanted: DataFrame, known: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Every known string within the edits that a wanted one allows.

    ``wanted`` has (*by, value, max_edits) with at most ``MOST_EDITS`` edits and
    ``known`` has (*by, term); both distinct and without NULL.  Returns
    (*by, value, max_edits, term, edits).
    """
    key = [*by, "length", "number", "piece"]
    places = wanted.select("*", F.explode(_places(F.col("value"), F.col("max_edits"))).alias("p")).select("*", "p.*").drop("p")
    pieces = known.select(*by, "term", F.explode(_pieces(F.col("term"))).alias("p")).select(*by, "term", "p.*")
    edits = F.levenshtein("term", "value", MOST_EDITS)
    found = places.join(pieces, key).select(*by, "value", "max_edits", "term", edits.alias("edits"))
    return found.where((F.col("edits") >= 0) & (F.col("edits") <= F.col("max_edits"))).distinct()


# ---------------------------------------------------------------- patterns


def _grams(text: Column) -> Column:
    last = F.length(text) - GRAM + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.substring(text, at, GRAM))


def term_grams(terms: DataFrame) -> DataFrame:
    """Terms (field, term) by each run of three characters that they hold, marks at both ends included."""
    marked = F.concat(F.lit(START), F.col("term"), F.lit(END))
    return terms.select("field", F.explode(F.array_distinct(_grams(marked))).alias("gram"), "term")


def required_grams(kind: Column, pattern: Column) -> Column:
    """Runs of three characters that every term matched by a wildcard or regex holds; maybe none.

    Of a regex without ``|``, the part before the first group, class or escape
    is read, less what a quantifier makes optional.
    """
    plain = F.regexp_extract(pattern, r"^[^(\[\\]*", 0)
    end = F.when(plain == pattern, F.lit(END)).otherwise(F.lit(""))
    optional = F.regexp_replace(F.concat(F.lit(START), plain), r"(?s).(?:[*?]|\{[^}]*\}?)[?+]?", "*")
    regex = F.when(pattern.contains("|"), F.lit("")).otherwise(F.concat(F.regexp_replace(optional, r"[+.^$)\]{}]", "*"), end))
    text = F.when(kind == "regex", regex).otherwise(F.concat(F.lit(START), pattern, F.lit(END)))
    return F.array_distinct(F.flatten(F.transform(F.split(text, r"[*?]+"), _grams)))


def holding(grams: DataFrame, wanted: DataFrame) -> DataFrame:
    """Terms that may hold all runs asked for: ``wanted`` (id, field, grams) gives distinct (id, field, term).

    They are those that hold the rarest of the runs, so that runs which very many
    terms hold are not read; the pattern itself has to be tested on them.
    ``grams`` is a table of :func:`term_grams`; repeated rows do no harm.
    """
    asked = wanted.select("id", "field", F.explode("grams").alias("gram"))
    often = grams.join(asked.select("field", "gram").distinct(), ["field", "gram"], "left_semi").groupBy("field", "gram").agg(F.count("*").alias("n"))
    # A run that no term holds is the rarest.
    rarest = asked.join(often, ["field", "gram"], "left").groupBy("id", "field").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram")).alias("rarest"))
    # One row for each pattern.  Written, its size is known, so that the much larger table of runs need not be moved to meet it.
    rarest = stored(rarest.select("id", "field", "rarest.gram"), "rarest-runs")
    return rarest.join(grams, ["field", "gram"]).select("id", "field", "term").distinct()


def constants(spark: SparkSession, *columns: Column) -> tuple:
    """Values of columns that depend on no table."""
    return tuple(spark.sql("SELECT * FROM VALUES (0)").select(*columns).first())
