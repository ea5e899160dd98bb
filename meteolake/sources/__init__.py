"""Data sources and sinks: captures, feed formats, the lake and the warehouse."""
