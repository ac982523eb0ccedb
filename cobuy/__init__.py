"""Product co-purchase recommendations on Spark.

Reads semi-structured catalog dumps (one row per text line), frames them into
product records, builds the catalog and the directed co-purchase link graph,
assigns dense integer IDs, trains and evaluates ALS matrix factorisation,
produces enriched top-k recommendation exports, and reports on those exports.
Every step is a DataFrame-to-DataFrame function so that Catalyst plans the
whole job and nothing data-sized passes through the Spark driver.
"""

__version__ = "0.1.0"
