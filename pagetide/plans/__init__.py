"""Named queries. Each takes a SparkSession and the input directory, and returns a DataFrame.

Queries that write data use a new temporary directory, isolating them from their input and from
each other. To persist the output, call the job in `pagetide.jobs` or `pagetide.streaming` directly.
"""
