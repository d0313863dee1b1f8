"""Split a corpus into equal-sized shards in pseudorandom order, shuffling the texts only once."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.sql import literal, quoted
from shelfrank.llm.corpus import checkpoint
from shelfrank.llm.splitters import KEY_BITS, compute_balanced_ranges
from shelfrank.operators.columns import shuffle_partitions
from shelfrank.storage.scratch import unstage

_ID_BITS = 24


def shard_by_bytes(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.001,
    row_overhead: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size``, 0-based ``shard`` and consecutive ``slot`` in that shard, using histogram sort.

    The size is the text's UTF-8 byte length plus ``row_overhead``. Each shard boundary deviates from its ideal
    position by at most ``tolerance`` times the target shard size, or else is as close as whole rows allow. Rows
    are ordered by a hash of the text and ``seed``, then by a hash of the id, so duplicate texts are adjacent and
    are split across shards only when balancing requires it. The result is partitioned and sorted in that order,
    ready for ``write.partitionBy("shard")``. A shard spans several tasks if there are more shuffle partitions
    than shards.

    A null text counts as empty, and long texts are never split. Null ids are treated like any other id. Duplicate
    rows each get a slot in the same shard. With fewer rows than shards, some shards are empty, and empty input
    produces empty output. Other columns pass through unless their names collide with output columns.
    """
    if num_shards < 1 or row_overhead < 0:
        raise ValueError(
            "there must be at least one shard, and the overhead cannot be negative"
        )
    text_hash = f"shiftrightunsigned(xxhash64({literal(seed)}, nvl(text, '')), {64 - KEY_BITS + _ID_BITS})"
    id_hash = f"pmod(xxhash64({literal(seed)}, doc_id), {2**_ID_BITS})"
    keyed = docs.selectExpr(
        "struct(*) AS given",
        f"shiftleft({text_hash}, {_ID_BITS}) + {id_hash} AS key",
        f"nvl(octet_length(text), 0) + {literal(row_overhead)} AS weight",
    )
    weights = checkpoint(keyed.drop("given"))
    ranges_per_shard = math.ceil(shuffle_partitions(docs) / num_shards)
    ranges = compute_balanced_ranges(
        weights, num_shards * ranges_per_shard, tolerance * ranges_per_shard
    )
    unstage(weights)

    slot_offsets = ranges.rows_before - ranges.rows_before[::ranges_per_shard].repeat(
        ranges_per_shard
    )
    slot_offset = F.from_json(F.lit(json.dumps(slot_offsets.tolist())), "array<long>")[
        F.col("range")
    ]
    row_number = F.expr(
        "row_number() OVER (PARTITION BY range ORDER BY key, given.doc_id, given.text)"
    )
    return ranges.exchange(keyed).select(
        *(
            f"given.{quoted(name)}"
            for name in docs.columns
            if name.lower() not in ("size", "shard", "slot")
        ),
        F.col("weight").alias("size"),
        F.expr(f"int(range DIV {ranges_per_shard}) AS shard"),
        (slot_offset + row_number - 1).alias("slot"),
    )
