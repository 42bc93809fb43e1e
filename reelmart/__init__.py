"""reelmart: a Spark-native ratings warehouse.

It loads raw movie-rating inputs against declared schemas, builds a star schema of
user, movie, genre, tag, date and time dimensions around a ratings fact, audits
keys, keeps dimension history, streams new ratings, and serves dashboard reports.
Every job is a DataFrame plan, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
