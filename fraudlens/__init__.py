"""Return-fraud and product-defect analytics on Spark.

The package turns a retail sales feed (one row per sale, with its return) into
trailing behaviour features, a logistic-regression fraud classifier, a k-means
anomaly detector, a hybrid risk table that combines both, and the store,
category, defect and score-distribution reports built on it.  Every step is a
DataFrame-to-DataFrame function or an MLlib fit, so the work runs on the
cluster; only model parameters and single-row statistics reach the driver.

Subpackages:

* ``sources``   -- CSV export parsing, the versioned table store, CSV export.
* ``functions`` -- column expressions shared by many operators.
* ``operators`` -- features, hybrid risk, reports, histograms, statistics.
* ``models``    -- the fraud classifier and the cluster anomaly model.
* ``plans``     -- whole jobs that read the source tables and run the above.
* ``streaming`` -- incremental versions of loading, features and scoring.
"""

__version__ = "0.1.0"
