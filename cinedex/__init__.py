"""cinedex: film-credit extraction and keyword search as Spark DataFrame jobs.

The package reads wiki page revisions or raw XML dumps, finds film articles by
their infobox, turns infobox credits and cast mentions into typed tables,
builds a whole-value keyword index in Parquet and answers term, wildcard,
regex, fuzzy, range and boolean searches, one at a time or as a table of
requests.  Every step is a DataFrame transformation made of Spark's built-in
functions, so Catalyst plans it and the work spreads across the cluster.
"""

from cinedex.functions.patterns import ROLES, SEARCH_FIELDS

__all__ = ["ROLES", "SEARCH_FIELDS"]
