"""A single-hash Bloom filter that drops most rows before the shuffle of a highly selective join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# One 64-bit word per key, capped at 32 MB. Beyond that the filter stays correct but has more false positives.
_MAX_FILTER_WORDS = 4 << 20


def might_contain(df: DataFrame, key: str) -> Column:
    """Return a predicate on column ``key`` matching every key in the materialized ``df``, with few false positives."""
    bitmap = np.zeros(min(df.count() + 1, _MAX_FILTER_WORDS), np.int64)
    bit_index = pmod(xxhash64(key), lit(64 * len(bitmap)))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    nonzero_words = (
        df.groupBy(shiftright(bit_index, 6).alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bitmap_bc = df.sparkSession.sparkContext.broadcast(bitmap)

    @arrow_udf("boolean")
    def is_set(bit_indices: pa.Array) -> pa.Array:
        word_indices, bit_offsets = np.divmod(bit_indices.to_numpy(), 64)
        return pa.array(bitmap_bc.value[word_indices] >> bit_offsets & 1 == 1)

    # Mark the UDF nondeterministic so Spark does not propagate the filter to the other side of the join.
    return is_set.asNondeterministic()(bit_index)
