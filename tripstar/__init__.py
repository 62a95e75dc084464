"""tripstar: a Spark engine that turns raw taxi trip files into a checked star-schema warehouse."""

__version__ = "0.1.0"
