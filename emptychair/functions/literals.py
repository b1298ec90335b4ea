"""Array and map literals, each built in one JVM call and constant-folded by the optimiser."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def constant_map(values: Mapping[str, Any], value_type: str) -> Column:
    """Build a map literal with string keys."""
    return from_json(lit(json.dumps(values)), f"map<string, {value_type}>")
