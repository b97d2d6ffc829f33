"""Incremental maintenance from streams of extract rows.

Each job reads extract files as a Structured Streaming file source and
merges every micro-batch into Parquet tables with ``foreachBatch``.  Tables
are split into hash buckets (or days) stored as partitions, so a batch
rewrites only the partitions it touches, using dynamic partition overwrite.
Progress lives in the stream checkpoint: a batch that was interrupted runs
again with the same rows and the same batch id, and every merge step is
idempotent, so a restart neither loses nor double-counts rows.
"""
