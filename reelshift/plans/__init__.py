"""Batch jobs.

Every job is a function `(spark, source, ...)` that returns a DataFrame. `source` is anything that
`sources.open_source` accepts. Jobs that write also take `target`, the directory of the keyed
tables. If it is omitted, they write to a new scratch directory, which serves as a safe dry run.
"""
