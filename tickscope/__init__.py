"""tickscope: find unusual market trades with Spark.

The library decodes exchange ticker frames, lands trade records in a replayable
raw zone, validates and cleans them, builds time and category features, learns
normal behaviour with k-means, scores each trade by its distance from its
cluster centre and serves the flagged trades as ranked lists and summaries.
Everything is expressed as DataFrame transformations so Catalyst plans it and
the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
