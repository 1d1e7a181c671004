"""tallyline: batch and streaming text-record analytics on Spark DataFrames.

The library turns raw delivered text lines (word corpora, patent records,
citation pairs, stored word counts, id lists, frequency tallies and grid
samples) into counts, inverted indexes, histograms, integrals, graph scores
and incrementally maintained tables.  Every operator is a DataFrame in,
DataFrame out function built from Spark's own expressions, so the same code
runs on a laptop and on a cluster.

Packages:

* ``tallyline.sources``   - reading and writing text lines and line tables
* ``tallyline.functions`` - Column expressions (tokens, fields, integers, bins)
* ``tallyline.operators`` - composable DataFrame operators
* ``tallyline.plans``     - end-to-end jobs built from the operators
* ``tallyline.streaming`` - Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
