"""viewlog: film and TV viewing logs joined to a title catalog, as Spark jobs."""

__version__ = "0.1.0"
