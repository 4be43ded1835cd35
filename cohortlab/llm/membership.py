"""Telling cheaply which rows may have a key of a large set, so that only those are shuffled."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the map that is broadcast: 8 MB, whatever the number of keys.
BITS = 2**26


def bitmap(keys: DataFrame, slot: Column) -> np.ndarray:
    """A map of BITS bits, eight to a byte, with the slot of every key set; slots are from 0 to BITS - 1."""
    slot = slot + 1
    maps = keys.groupBy((F.bitmap_bucket_number(slot) - 1).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    held = np.zeros(BITS // 8, dtype=np.uint8)
    for row in maps:
        part = np.frombuffer(row["bits"], dtype=np.uint8)
        held[row["part"] * len(part) : (row["part"] + 1) * len(part)] = part
    return held


def slots_held(held: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot of the map is set."""
    return (held[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def may_be_in(column: str, keys: DataFrame, key: str) -> Column:
    """A condition that holds for every row whose `column` is among the keys, and for few others while keys are far fewer than BITS."""
    shared = keys.sparkSession.sparkContext.broadcast(bitmap(keys, F.pmod(F.xxhash64(key), F.lit(BITS))))

    @F.pandas_udf("boolean")
    def is_held(slots: pd.Series) -> pd.Series:
        return pd.Series(slots_held(shared.value, slots.to_numpy()))

    return is_held(F.pmod(F.xxhash64(column), F.lit(BITS)))
