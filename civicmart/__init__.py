"""civicmart: a Spark-native warehouse and analytics library for municipal open data.

It turns raw municipal ledgers, election results, population counts and
census indicators into a star schema, and computes fiscal dependency and
spending efficiency indices, mayoral term histories, development clusters,
rankings, correlations and data-quality reports as DataFrame operations.
"""

__version__ = "0.1.0"
