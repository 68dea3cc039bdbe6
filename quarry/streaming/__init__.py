"""Structured Streaming jobs: file and sentence sources, running counts, running top-N.

All stream queries keep their progress and state in a checkpoint folder, so a stop and
restart neither loses nor repeats input.  Sinks are exactly-once: the file sink, or a
``foreachBatch`` writer that overwrites the folder of its own batch id.
"""
