"""stockyard: yearly analytics over daily stock quotes, written as Spark DataFrame jobs.

The package reads raw quote and listing tables (or their delimited text files),
validates and curates them, and builds two yearly reports: one per stock and one
per industry. It also builds reproducible smaller and larger copies of the quote
history for scaling runs and keeps the reports current from a quote feed.

Layout:
    schemas     declared StructTypes of every input and output
    functions   column expressions (date checks, name cleaning, CSV field splitting)
    sources     table and file readers and writers
    operators   DataFrame -> DataFrame building blocks
    plans       end-to-end jobs and the named queries built from the blocks
    streaming   Structured Streaming jobs over the quote feed
"""

__version__ = "0.1.0"
