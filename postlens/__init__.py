"""postlens: topic discovery and topic analytics over forum dumps, as Spark DataFrame jobs.

The library loads monthly NDJSON dumps of forum submissions and comments into typed
tables, turns post text into vectors, reduces and clusters those vectors by density, and
describes the resulting topics (terms, keyword matches, communities, authors, timelines
and a power-law fit of topic sizes).  Every function takes and returns DataFrames or
paths; nothing larger than a bounded summary is brought to the Spark driver.
"""

__version__ = "0.1.0"
