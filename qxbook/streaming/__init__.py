"""Streaming jobs that ingest files arriving in a data folder and keep a store up to date.

Messages can arrive months late and out of order, so no job uses a watermark. Each retains the state
it needs to correct earlier output, and its final result is independent of micro-batch boundaries.
By default a job processes all available files and returns its result table. Rerunning it with the
same ``store_dir`` resumes from its checkpoint.
"""
