"""hexloom: tiling and analytics jobs for data on the H3 hexagonal grid, on Spark."""

__version__ = "0.1.0"
