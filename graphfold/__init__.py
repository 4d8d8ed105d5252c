"""graphfold: holdings graphs as Spark DataFrames.

Linked-data documents about fund holdings (JSON-LD and N-Triples) are read
into a DataFrame of triples, matched and traversed with ordinary Spark joins
and aggregates, flattened into nested portfolio tables, and exported again.
Runs are recorded in an append-only manifest table.
"""

__version__ = "0.1.0"
