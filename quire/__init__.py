"""quire: batch and streaming analytics on Spark for three kinds of work.

* counting words in folders of plain-text files (``operators.words``,
  ``plans.corpus``, ``plans.word_count``, ``streaming.words``),
* loading a CSV catalogue into managed tables and counting it by pattern
  (``operators.catalogue``, ``sources.tables``, ``plans.catalogue``),
* cleaning rating feeds and training, tuning and evaluating alternating
  least squares recommenders (``operators.ratings``, ``operators.evaluation``,
  ``operators.recommender``, ``plans.recommender``, ``streaming.ratings``).

Every function takes and returns DataFrames; the caller owns the session,
the paths and the table names. Only scalar metrics ever reach the driver.
"""

__version__ = "0.1.0"
