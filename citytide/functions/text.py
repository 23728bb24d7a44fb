"""Helpers for code lookups, hash fingerprints and name normalization."""

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    expr,
    lit,
    pandas_udf,
    regexp_replace,
    try_element_at,
)


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a constant ``mapping``, returning null if the key is null or not found."""
    entries = [lit(item) for entry in mapping.items() for item in entry]
    return try_element_at(create_map(*entries), key)


def fingerprint(*columns: str) -> list[Column]:
    """Return two 64-bit hash columns, ``print_1`` and ``print_2``, to replace long values in equality comparisons.

    With 128 bits, the collision probability is negligible even across trillions of rows.
    """
    # Spark's hash functions skip nulls, so include an is-null flag for each column.
    hash_inputs = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    return [expr(f"xxhash64({seed}, {hash_inputs}) AS print_{seed}") for seed in (1, 2)]


def name_key(name: Column) -> Column:
    """Remove all whitespace from a name and apply Unicode NFC normalization, so that variants compare equal."""

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return normalize_nfc(regexp_replace(name, r"\p{IsWhite_Space}+", ""))
