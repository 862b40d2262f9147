"""Structured Streaming jobs that update tables as records arrive.

Each ``start_...`` function takes a streaming DataFrame and a checkpoint location, from which a
restarted stream resumes. By default it processes all available data and stops; pass an ``interval``
such as ``"5 minutes"`` to keep it running. No job uses a watermark, so late sales are not dropped.
"""
