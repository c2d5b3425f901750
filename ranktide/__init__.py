"""Track, store and analyse the ranked results of video searches with Spark."""

__version__ = "0.1.0"
