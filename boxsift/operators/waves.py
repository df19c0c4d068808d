"""Split long-running jobs into waves. Spark writes are atomic, so a single failed write could lose days of work."""

import logging
import math
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from boxsift.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WaveScheduler:
    """Splits work into waves (batches) committed sequentially, so that an interruption loses only the current one."""

    rows: int = 10_000_000

    def split(
        self, df: DataFrame, keys: Sequence[str], n_rows: int
    ) -> Iterator[DataFrame]:
        """Hash-partition ``df`` by ``keys`` and yield it in waves of roughly ``self.rows`` rows each."""
        n_waves = math.ceil(n_rows / self.rows)
        if n_waves <= 1:
            yield df
            return
        bucketed_df = df.withColumn(
            "_wave", pmod(xxhash64(lit("wave"), *keys), lit(n_waves))
        )
        staged_df = materialize(bucketed_df.hint("rebalance", "_wave"), "_wave")
        start_time = time.monotonic()
        for n_done in range(1, n_waves + 1):
            yield staged_df.where(col("_wave") == n_done - 1).drop("_wave")
            seconds_left = (time.monotonic() - start_time) / n_done * (n_waves - n_done)
            log.info(
                "Wave %d of %d is done, about %s left.",
                n_done,
                n_waves,
                timedelta(seconds=round(seconds_left)),
            )
