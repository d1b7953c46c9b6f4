"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job takes streaming DataFrames and a warehouse and returns an unstarted writer, so the caller
chooses the trigger. Checkpoints are stored in the warehouse, and batch replays are idempotent.

Records can arrive days late and must still be processed, so no watermark could safely evict state.
Jobs therefore keep their state in partitioned tables rather than in a state store that would grow
without bound. Each micro-batch reads only the partitions it affects.
"""
