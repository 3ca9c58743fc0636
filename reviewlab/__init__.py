"""Review analytics on Spark.

Cleans and joins business, user and review records, ranks categories,
summarises locations, measures rating and activity distributions and growth,
scores review sentiment from a lexicon, builds user and business feature
tables, draws reproducible class-balanced samples, trains and evaluates
star-rating models, and suggests users and restaurants to each other. Every operator is a function from DataFrames to
DataFrames (or an MLlib pipeline), so they compose into one lazy plan that
Catalyst optimises as a whole.

Layout:

* ``sources``    - table loading, JSON-lines exports, CSV folders and reports.
* ``functions``  - column expressions shared by the operators.
* ``operators``  - the relational, text, sampling, metric and model operators.
* ``plans``      - jobs that run an operator end to end from a table folder.
* ``streaming``  - incremental versions of the review jobs.
"""

__version__ = "0.1.0"
