"""Data sources and sinks: landing folders, the spool, the queue, the store and databases."""
