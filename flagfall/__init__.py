"""Flagfall: taxi trip analytics on Apache Spark.

``functions`` builds column expressions, ``operators`` provides DataFrame transformations, ``models``
fits and applies fare and demand models, and ``sources`` reads and writes storage. ``jobs`` and
``streaming`` combine them into scheduled pipelines, and ``plans`` runs each analysis over a
directory of input tables. ``llm`` is a separate package for preprocessing text corpora.
"""

__version__ = "0.1.0"
