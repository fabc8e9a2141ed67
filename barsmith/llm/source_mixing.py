"""Mixing documents of several sources to target weights by proportionate-fair scheduling."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.numbering import number_rows
from barsmith.session import read_table

BLOCK_ROWS = 64
#: Production target: a source's weight is its row count to this power, which lifts small sources.
TEMPER = 0.7


def fair_schedule(weights: list[float], blocks: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """The schedule of all ``blocks`` of every source: (source, block, release, deadline, slot).

    Block k of a source with weight w, a share of all weights, may not run
    before floor(k / w) and must run before ceil((k + 1) / w).  In every slot
    the released block with the earliest deadline runs.  As the weights add up
    to 1, each block meets its window, so no source is ever a whole block ahead
    of or behind its weight.  Slots stay empty where sources have run out.
    Fractions keep the windows exact however long the schedule is.
    """
    exact = [Fraction(w) for w in weights]
    scale = math.lcm(*(w.denominator for w in exact))
    parts = [int(w * scale) for w in exact]
    total = sum(parts)
    waiting = [(0, i, 0) for i, n in enumerate(blocks) if n]    # the next block of each source: release, source, block
    ready: list[tuple[int, int, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * total // parts[i]), i, k, release))
        deadline, i, k, release = heapq.heappop(ready)
        yield i, k, release, deadline, slot
        if k + 1 < blocks[i]:
            heapq.heappush(waiting, ((k + 1) * total // parts[i], i, k + 1))
        slot += 1


def mix_sources(df: DataFrame, key: str = "doc_id", source: str = "source", weights: dict | None = None,
                temper: float = TEMPER, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` with the columns mix_block, mix_release, mix_deadline and mix_slot.

    A source's rows are numbered and cut into blocks of ``block_rows``; only its
    last block can be shorter.  Reading slots in order gives every source its
    weight to within one block, until the first source has no blocks left; the
    others then keep their ratios.  Each row appears once, whatever its source's size.

    ``weights`` are given by source name; without them a source weighs its row
    count to the power ``temper``.  A null source is a source of its own.
    A source that is missing in ``weights`` or has no positive weight is an
    error, as its rows would be lost.  The schedule, one row a block, is made on the driver.
    """
    spark = df.sparkSession
    counts = sorted(((r[0], r[1]) for r in df.groupBy(source).count().collect()), key=lambda r: (r[0] is None, str(r[0])))
    if weights is not None and (lost := [s for s, _ in counts if not weights.get(s, 0) > 0]):
        raise ValueError(f"no weight for sources {lost[:5]}")
    shares = [weights[s] if weights is not None else n ** temper for s, n in counts]
    kind = df.schema[source].dataType.simpleString()
    plan = spark.createDataFrame([(counts[i][0], *row) for i, *row in fair_schedule(shares, [-(-n // block_rows) for _, n in counts])],
                                 f"_source {kind}, _block long, mix_release long, mix_deadline long, mix_slot long")
    return (number_rows(df, source, [key], "_number").withColumn("mix_block", F.floor(F.col("_number") / block_rows))
            .join(plan, F.col(source).eqNullSafe(F.col("_source")) & (F.col("mix_block") == F.col("_block")))
            .drop("_number", "_source", "_block"))


def mix_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document in the mix of all sources."""
    return mix_sources(read_table(spark, base_dir, "documents").select("doc_id", "source"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` in the order of the mix: written files follow each other slot by slot.

    Every row and column comes back as it was; texts are not looked at.
    """
    place = "mix_slot", F.xxhash64("doc_id")
    return (mix_sources(docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source"))
            .repartitionByRange(*place).sortWithinPartitions(*place).select("document.*"))
