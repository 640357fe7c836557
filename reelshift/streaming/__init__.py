"""Streaming jobs that update target tables as new files arrive in the source folder.

Each job stores its checkpoint in the target, so restarting with the same target resumes where it
left off. By default a job processes the available data, returns its table and exits, which suits
scheduled runs; with `every` it keeps running. No job uses a watermark, since late rows must never
be dropped.
"""
