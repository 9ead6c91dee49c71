"""seglab: table preparation, statistical exploration and k-means segmentation on Spark.

Every operator takes and returns Spark DataFrames. The heavy work runs as Spark SQL
aggregates, joins, windows and MLlib fits; only small fitted statistics (quartiles,
bounds, centres) ever reach the Spark driver.
"""

__version__ = "0.1.0"
