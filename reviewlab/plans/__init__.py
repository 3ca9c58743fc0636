"""End-to-end jobs: each reads a folder of raw tables and runs one analysis.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame; jobs with
outputs take the output paths as keyword arguments. Reference SQL constants
beside them state the same result for DuckDB over views named like the raw
tables (businesses, reviewers, reviews, lexicon, rating_predictions).
"""
