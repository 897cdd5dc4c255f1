"""Keyed state for incremental jobs, with read and write costs that scale with the batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tierlake.operators.joins import semi_join, anti_join
from tierlake.operators.ranking import latest_by_key
from tierlake.sources.tables import CommitMetadata, Table

# Spark config key for the number of hash partitions (slots) in a new log. Existing logs ignore it.
SLOTS_SETTING = "spark.tierlake.keyedLog.slots"
DEFAULT_SLOTS = 16


@dataclass(frozen=True)
class KeyedLog:
    """An append-only table partitioned by `slot`, with all entries for a key in one partition.

    Each batch reads only the partitions containing its keys and appends only its own entries.

    Attributes:
        slot: Partition expression that is constant per key, such as a date. Defaults to a key hash.
        recency: Optional ordering columns. If set, only the latest entry for each key is returned,
            and older entries are dropped when the table is compacted.
    """

    table: Table
    keys: Sequence[str]
    slot: Column | None = None
    recency: Sequence[str] = ()

    def entries_for(self, batch: DataFrame) -> DataFrame:
        """Return the entries for the keys in `batch`, a materialized frame in the entry schema."""
        if not self.table.exists:
            return batch.limit(0)
        stored = self.table.read_partitions(
            self.table.partitions_of(self._slotted(batch))
        )
        stored = stored.drop("slot")
        if not self.recency:
            return semi_join(stored, batch, self.keys)
        # Compaction leaves few entries per key, so there is no skew and the join and the
        # deduplication can share one shuffle.
        entries = stored.join(
            batch.select(*self.keys).distinct(), list(self.keys), "left_semi"
        )
        return self._current(entries.select(*stored.columns))

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Return the rows of a materialized batch whose key is not yet in the log."""
        return anti_join(batch, self.entries_for(batch), self.keys)

    def add(self, entries: DataFrame, metadata: CommitMetadata) -> None:
        metadata = {**metadata, "slots": self._slots}
        self.table.append(self._slotted(entries), metadata, ["slot"], self._current)

    @property
    def _slots(self) -> int:
        configured_slots = self.table.spark.conf.get(SLOTS_SETTING, str(DEFAULT_SLOTS))
        return int(self.table.marks.get("slots", configured_slots))

    def _slotted(self, df: DataFrame) -> DataFrame:
        hash_bucket = pmod(xxhash64(*self.keys), lit(self._slots))
        return df.withColumn("slot", hash_bucket if self.slot is None else self.slot)

    def _current(self, entries: DataFrame) -> DataFrame:
        return (
            latest_by_key(entries, self.keys, self.recency) if self.recency else entries
        )
