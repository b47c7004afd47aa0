"""offerlens: offer-response analytics on Spark.

Cleans an offer catalog, customer profiles and an event log, labels every
received offer with its first later view, splits each customer's history in
time, builds offer and customer features and trains boosted trees, logistic
regression and a tree-leaves-into-regression hybrid, scored by normalized
entropy.  Everything is expressed with Spark DataFrames, Spark SQL, MLlib and
Structured Streaming.
"""

__version__ = "0.1.0"
