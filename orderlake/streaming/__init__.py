"""Structured Streaming jobs that maintain the Bronze, Silver and Gold layers incrementally.

Each job is a ``DataStreamWriter`` whose checkpoint is stored alongside its output. Pass it to ``feeds.start`` to run it
continuously, or to ``feeds.run_available_now`` to process the available input and stop.
"""
