"""contactflow: conference-speaker contact jobs as Spark DataFrame operators.

The package turns event catalogs, crawled web pages and hand-made rosters into
speaker lists, matches speakers against a people directory, and cleans the
result into export-ready contact lists. Every operator is a function from
DataFrames to a DataFrame; job functions named ``*_job`` take a SparkSession and
a folder of Parquet tables and return the job's result without collecting it.
"""

__version__ = "0.1.0"
