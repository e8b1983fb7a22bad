"""Find fingerprints shared by multiple owners, at a scale of about one fingerprint per word of the corpus.

Shuffling one row per fingerprint would cost several times the corpus size, even though most occur only
once. Fingerprints are therefore packed into arrays for the shuffle, and only matches become rows.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from playlytics.llm.common import limit_arrow_batches, stage
from playlytics.llm.kernels.sightings import (
    BLOCK_SIGHTINGS,
    Sightings,
    match,
    make_bucket_packer,
)
from playlytics.session import shuffle_partitions

_PACKED_BUCKET_SCHEMA = (
    "bucket int, key array<bigint>, owner array<bigint>, detail array<int>"
)
_PAIR_SCHEMA = (
    "key bigint, owner bigint, detail int, earlier_owner bigint, earlier_detail int"
)


def find_repeat_occurrences(
    df: DataFrame,
    extract: Callable[[pa.RecordBatch], Sightings],
    estimated_count: int,
    passes: int,
) -> list[DataFrame]:
    """Find occurrences whose key a smaller owner also has, with one such ``earlier_owner`` and its ``earlier_detail``.

    ``extract`` returns the occurrences in a batch of ``df``, which must have a ``text`` column, and
    ``estimated_count`` is their approximate total. Keys are partitioned across ``passes`` scans, dividing
    shuffle disk usage by that factor. Returns one staged DataFrame per pass; an occurrence may appear
    more than once.
    """
    limit_arrow_batches(df.sparkSession)
    num_buckets = max(
        shuffle_partitions(df.sparkSession),
        math.ceil(estimated_count / passes / BLOCK_SIGHTINGS),
    )
    packed_dfs = [
        df.mapInArrow(
            make_bucket_packer(extract, num_buckets, passes, pass_index),
            _PACKED_BUCKET_SCHEMA,
        )
        for pass_index in range(passes)
    ]
    return [
        stage(packed_df.groupBy("bucket").applyInArrow(match, _PAIR_SCHEMA))
        for packed_df in packed_dfs
    ]
