"""Merchant purchase analytics on Apache Spark.

Importing the package does not start a Spark session. See the README for an overview of the subpackages.
"""

__version__ = "0.1.0"
