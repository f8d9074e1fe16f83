"""Streaming jobs that update a table incrementally as readings arrive.

Each job has two entry points: ``start_...`` takes any streaming DataFrame and a dedicated ``job_dir``, and
``stream_...`` replays the tables in a data directory through the job and returns the result.

Late readings are always processed, so no job uses a watermark. When restarted with the same directory, a job resumes
from its checkpoint with exactly-once semantics.
"""
