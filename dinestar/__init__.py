"""dinestar: restaurant-listing analytics on Apache Spark.

The package loads restaurant listings (as raw text tables or as staged CSV
files), builds a star schema with deterministic surrogate keys, audits and
incrementally maintains its dimensions, answers business questions about
ratings, cuisines, costs, services and cities, stacks the answers into one
report and exports everything as CSV.

Sub-packages:

* ``functions`` - column expressions (text normalisation, number reading,
  exact rounded means, report formatting).
* ``sources``   - table access, versioned tables, staged CSV parsing, file
  manifests and CSV export.
* ``operators`` - DataFrame-to-DataFrame building blocks (keys, dimensions,
  facts, audits, analytics, report, profiling, sketches, entity resolution,
  reviews, learning, history).
* ``plans``     - runnable jobs: each takes a SparkSession and the folder
  holding the input tables and returns a DataFrame.
* ``streaming`` - Structured Streaming ingestion of staged files.
"""

__version__ = "0.1.0"
