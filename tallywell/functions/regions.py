"""Column expressions for world regions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_REGION = "Unknown"


def world_region() -> Column:
    """Return the region of a row joined to the country lookup table, or `Unknown` if null."""
    return F.coalesce("world_region", F.lit(UNKNOWN_REGION)).alias("world_region")
