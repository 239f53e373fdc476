"""churnlens: customer-retention analytics on Spark.

Turns raw e-commerce click-stream exports into per-user behavioural
features, out-of-time churn labels, trained and compared classifiers,
exact evaluation metrics, scores and per-user explanations. Every step is
a DataFrame-to-DataFrame function that runs as ordinary Spark jobs.
"""

__version__ = "0.2.0"
