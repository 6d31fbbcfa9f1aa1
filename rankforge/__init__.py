"""rankforge: learning to rank on search impression logs, built on Spark DataFrames.

The library profiles and cleans hotel-search impression logs, builds ranking
features (within-search ranks and standard scores, leave-one-search-out target
encodings with cold-start fallbacks, competitor summaries, search segments and
latent factors), trains a distributed LambdaMART ranker and writes each
search's items in predicted order.

Subpackages:

- ``sources``: typed readers, ingestion and writers for logs and ranked lists.
- ``functions``: column expressions shared by the operators.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: jobs of ``(spark, base_dir)`` and end-to-end ranking pipelines.
- ``streaming``: incremental jobs over a log that arrives as a stream.
"""

__version__ = "0.1.0"
