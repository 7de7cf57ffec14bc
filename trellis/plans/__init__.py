"""End-to-end jobs.

Each module holds path-taking entry points (read input, compute, write
output) and query functions of ``(spark, base_dir)`` that run the same work
over the stored tables in ``base_dir``.  Outputs and stages of the query
functions go to fresh folders below the session's checkpoint folder.
"""
