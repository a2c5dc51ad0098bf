"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result.

Jobs that write output take ``out_dir``, which defaults to a new scratch directory. Jobs that read
text take ``files``, and fall back to the ``file_lines`` table if it is omitted.
"""
