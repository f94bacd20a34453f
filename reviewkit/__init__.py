"""reviewkit: review analytics on Spark DataFrames.

The package loads review deliveries, a business directory, a friendship
graph and two word lists into typed DataFrames, and computes review,
business, graph and lexicon-sentiment statistics from them.  Every
operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so the same code runs on a laptop or a large cluster.

Layout:

* ``reviewkit.sources``   - landing-table readers, decoders, delimited-file scans, sinks
* ``reviewkit.functions`` - column expressions (base64 text, epoch instants, tokens)
* ``reviewkit.operators`` - review, business, graph, sentiment, text and estimate operators
* ``reviewkit.plans``     - named jobs over a folder of input tables, and reports
* ``reviewkit.streaming`` - incremental versions of the jobs over streamed deliveries
"""

__version__ = "0.1.0"
