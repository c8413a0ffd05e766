"""Structured Streaming jobs over delivery files as they land.

Each job reads a landing folder of delivered on-time files (Parquet, the
flights schema) oldest file first, applies exactly the batch code of
:mod:`tarmac.operators`, and writes through a checkpointed sink, so a stop
and restart at any point neither loses nor repeats a line.
"""
