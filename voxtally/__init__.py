"""Cleaning, scoring and monitoring of customer-satisfaction surveys on Apache Spark.

Package layers, from lowest to highest:

* ``functions``: column expressions, shared by batch and streaming code.
* ``sources``: input tables, CSV files, scratch space and persisted results.
* ``operators``: reusable DataFrame transformations.
* ``models``: sentiment models and estimators fitted on Spark.
* ``plans`` and ``streaming``: built-in jobs, called as ``job(spark, data_dir)``.
"""

__version__ = "0.1.0"
