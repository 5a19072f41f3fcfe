"""reelstat: rating analytics and additive rating models on Apache Spark.

The library turns a rating log and a movie catalogue into reproducible
development, validation, training and test sets, profiles them, fits an
ordered additive model (global mean plus movie, user, genre-combination and
rating-year effects, each optionally shrunk by a penalty), tunes the penalty
over a whole grid in one pass, scores and ranks movies, ingests raw
``::``-delimited feeds (batch and streaming) and keeps the tables current.

Layout:

* ``reelstat.sources``   - fixed-schema readers for tables and raw text feeds.
* ``reelstat.functions`` - Column expressions shared by the operators.
* ``reelstat.operators`` - DataFrame -> DataFrame building blocks.
* ``reelstat.plans``     - named jobs over a data folder, with written tables.
* ``reelstat.streaming`` - Structured Streaming versions of the feed jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
