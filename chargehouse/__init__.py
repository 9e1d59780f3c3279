"""A Spark data lake, warehouse and reports for Swiss electric-vehicle charging data."""

__version__ = "0.1.0"
