"""Hotel review analytics on Spark.

Three stages turn raw guest reviews into data products:

* review stage: clean, split and aspect-tag review sentences, score each distinct
  sentence once and aggregate monthly sentiment per hotel, aspect and month;
* drift stage: review-weighted trend and leave-one-out seasonal anomalies per
  hotel and aspect;
* recommendation stage: traveller profiles to aspect weights, travel dimensions,
  an archetype slug and the best-matching hotels with written evidence.

Every step is a function from DataFrames to a DataFrame built from Spark SQL
expressions, so Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
