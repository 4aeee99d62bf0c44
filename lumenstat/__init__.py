"""lumenstat: column statistics, linear regression and text classification on Spark.

The library is organised as

* ``sources``   – table readers and CSV export readers/writers;
* ``functions`` – column expressions (price validation, missing masks, tokens, scoring);
* ``operators`` – distributed building blocks (moments, splits, pairing, AUC,
  gradient-descent estimator, text features, cross-validated classifiers,
  stored state tables);
* ``plans``     – the batch jobs, one function per job, taking ``(spark, data_dir)``;
* ``streaming`` – Structured Streaming jobs with checkpointed, idempotent sinks.
"""

__version__ = "0.1.0"
