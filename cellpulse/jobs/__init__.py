"""Jobs: each takes a SparkSession and a folder of input tables and returns a DataFrame.

Batch jobs live in ``batch``, jobs that write and read back durable outputs in
``durable``, and streaming jobs in ``streams``.
"""
