"""A Spark warehouse for senior-living operators that builds a star schema and reports from monthly CSV exports."""

__version__ = "0.1.0"
