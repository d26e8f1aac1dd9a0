"""tunestack: a music event-log warehouse on Spark.

Raw event logs, CSV exports and song catalog records become typed staging
tables, a star schema (songplays plus users, songs, artists and time), keyed
lookup tables for listening-history questions, and quality reports. Every
builder is a pure function from DataFrames to a DataFrame, so the same code
serves batch jobs, Structured Streaming micro-batches and tests.
"""

__version__ = "0.1.0"
