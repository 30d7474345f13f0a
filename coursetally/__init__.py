"""Sales and traffic analytics for an online course shop, as Spark jobs."""

__version__ = "0.1.0"
