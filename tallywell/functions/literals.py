"""Map and array literals for inlining small lookup tables in expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_map(mapping: Mapping[str, object], value_type: str) -> Column:
    """Build a map literal with string keys. Spark's map lookups are linear, so keep it small.

    It is sent as one JSON string that the optimizer constant-folds, avoiding per-element JVM calls.
    """
    return F.from_json(F.lit(json.dumps(mapping)), f"map<string, {value_type}>")


def literal_array(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string like `literal_map`."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
