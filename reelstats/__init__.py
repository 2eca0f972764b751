"""reelstats: film-ratings analytics on Spark.

Flattens a relational film catalogue into a pipe-delimited export, bulk-loads it
into keyed stored tables, keeps those tables current from a change log, and
answers ranking and distribution questions either from stored insights or
on demand from the base tables. Everything is expressed with DataFrame
operations so Catalyst and adaptive execution choose the physical plan.
"""

__version__ = "0.1.0"
