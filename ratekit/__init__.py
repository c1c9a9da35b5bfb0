"""ratekit: rating analytics on Spark.

Load rating logs and film catalogues, make reproducible stratified holdouts,
profile the data, fit additive bias models over ordered keys with optional
shrinkage, tune the shrinkage over a whole grid at once and compare models by
RMSE. Every operator takes and returns DataFrames and is built from Spark's own
functions, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
