"""starmart: sales, inventory and data-quality analytics for a retail star schema on Spark."""

__version__ = "0.2.0"
