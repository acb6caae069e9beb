"""basketry: recommendation analytics for an online shop, written as Spark jobs.

From tables of products, users and behaviour events the library checks data
quality, builds behavioural and content features, fits collaborative
(truncated SVD) and content-based (TF-IDF and cosine) models, blends them into
ranked lists for every user at once, analyses A/B experiments from exposure
and action logs, and computes monitoring, alerting and cost figures from a
serving request log, in batch and with Structured Streaming.

Layout:
    sources    table schemas, readers and atomic writers
    functions  column expressions shared by the operators (weights, hashing,
               ranking, text, statistics, small dense linear algebra)
    operators  DataFrame -> DataFrame building blocks
    plans      runnable jobs over a folder of tables: (spark, data_dir) -> DataFrame
    streaming  Structured Streaming versions of the live monitors
"""

__version__ = "0.1.0"
