"""DataFrame-to-DataFrame transformations.

Data may be heavily skewed by video, channel, tag or term. Operators therefore pre-aggregate before
shuffling, and use ``ordering`` and ``joins`` where a plain window or join would send all rows for a
hot key to a single task.
"""
