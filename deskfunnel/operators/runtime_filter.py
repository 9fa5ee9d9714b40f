"""Spark runtime Bloom filter settings for selective joins against a wide table."""

import sys
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

# Gives a false positive rate of about 1%.
BITS_PER_KEY = 10

_BLOOM_FILTER = "spark.sql.optimizer.runtime.bloomFilter"


@contextmanager
def runtime_filter(keys: DataFrame) -> Iterator[None]:
    """Make joins with `keys` that execute in this context drop most unmatched rows at scan time.

    Spark only builds the filter if `keys` is stored data filtered by a comparison predicate. Its
    size is capped at `maxNumBits` (8 MB by default); a saturated filter has more false positives,
    but the join stays exact. The settings apply session-wide until the context exits.
    """
    key_count = max(keys.count(), 1)
    overrides = {
        # Spark's thresholds use file sizes, which do not reflect join selectivity.
        f"{_BLOOM_FILTER}.creationSideThreshold": sys.maxsize,
        f"{_BLOOM_FILTER}.applicationSideScanSizeThreshold": 0,
        f"{_BLOOM_FILTER}.expectedNumItems": key_count,
        f"{_BLOOM_FILTER}.maxNumItems": key_count,
        f"{_BLOOM_FILTER}.numBits": key_count * BITS_PER_KEY,
        # The key set grows with the data, so send tasks only the filter instead of broadcasting it.
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    conf = keys.sparkSession.conf
    original_settings = {name: conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            conf.set(name, str(value))
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)
