"""shiftlens: monitoring of tabular data and the classifiers trained on it, on Spark.

Subpackages:

* ``sources``   – readers for the intake log, partner CSV uploads, stored baselines, the model registry
  and the scoring log.
* ``functions`` – column expressions (label encoding, NaN handling, PSI terms) and p-value functions.
* ``operators`` – DataFrame-to-DataFrame building blocks: exact ranks and quantiles, profiles, drift
  scores, metrics, splits, preprocessing, model training, investigation and reports.
* ``plans``     – the jobs a monitoring team runs, each a function of ``(spark, data_dir)``.
* ``streaming`` – Structured Streaming versions of the intake, scoring and monitoring jobs.
"""

__version__ = "0.1.0"
