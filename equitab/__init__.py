"""equitab: group-fairness audits of tables and classifiers, as Spark jobs.

The package answers three questions about a table with a protected
attribute and an outcome:

* who is in the data (each group's share of the rows),
* whether recorded outcomes differ by group (outcome rate per group),
* whether classifiers trained on it treat groups differently
  (accuracy beside disparate impact).

Every step is a DataFrame or Spark ML job, so the same code runs on a
laptop and on a cluster.  Sub-packages:

``sources``    table schemas, validated loading, delimited text
``functions``  column expressions shared by the operators
``operators``  reusable operators (dedupe, cohort, profiles, fairness
               metrics, encoders, split, classifiers)
``plans``      the end-to-end jobs, each a function of (spark, data_dir)
``streaming``  incremental versions of the ingest and report jobs
"""

__version__ = "0.1.0"
