"""Exactly-once upserts of streaming micro-batches into a persisted table."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from reelwise.sources import files, store, tables

# Number of parts in one generation that are compacted into a single part of the next generation.
FAN_IN = 8


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a reader for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.read()


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query checkpointed in ``folder``, triggered every ``interval`` or with ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


class UpsertTable:
    """A merge-on-read table stored as per-batch changes, which ``merge`` reduces to one row per key.

    Each batch writes only its own changes, regardless of table size. To keep reads cheap, every ``FAN_IN`` parts
    of the same generation are compacted into one, so ``merge`` must accept its own output. The batch ID is committed
    with the changes, which makes replaying a batch after a restart idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._folder = f"{folder}/table"
        self._schema = schema
        self._merge = merge
        self._written: set[str] = set()
        self._retired: list[str] = []

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        parts = [part.read() for part in self._live_parts()] or [
            tables.create_local_df(self._spark, [], self._schema)
        ]
        return (
            parts[0]
            if len(parts) == 1
            else self._merge(reduce(DataFrame.unionByName, parts))
        )

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changes (one row per key), unless the batch is already committed."""
        live_parts = self._live_parts()
        absorbed, generation = [], 0
        while (
            len(
                tier := [
                    part
                    for part in live_parts
                    if part.notes["generation"] == generation
                ]
            )
            == FAN_IN - 1
        ):
            absorbed += tier
            generation += 1
        if absorbed:
            changes = self._merge(
                reduce(
                    DataFrame.unionByName, (part.read() for part in absorbed), changes
                )
            )
        self._commit(changes, batch_id, live_parts, absorbed, generation)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with a batch's rows, unless the batch is already committed."""
        live_parts = self._live_parts()
        self._commit(df, batch_id, live_parts, absorbed=live_parts, generation=0)

    def _live_parts(self) -> list[store.Version]:
        """Return the parts not superseded by a compaction or overwrite, newest first."""
        latest = store.find_latest_version(self._spark, self._folder)
        if latest is None:
            return []
        return [
            latest,
            *(
                store.open_version(self._spark, f"{self._folder}/{name}")
                for name in latest.notes["beside"]
            ),
        ]

    def _commit(
        self,
        df: DataFrame,
        batch_id: int,
        live_parts: list[store.Version],
        absorbed: list[store.Version],
        generation: int,
    ) -> None:
        if live_parts and live_parts[0].notes["batch_id"] >= batch_id:
            # Consume the replayed batch anyway: a stateful query commits its state only as rows are consumed.
            df.write.format("noop").mode("append").save()
            return
        retained_names = [part.name for part in live_parts if part not in absorbed]
        part = store.publish(
            df,
            self._folder,
            batch_id=batch_id,
            generation=generation,
            beside=retained_names,
        )
        self._written.add(part.path)
        if absorbed:
            # Defer deletion by one compaction so in-flight reads can finish. Only delete parts written by this run.
            for path in self._written.intersection(self._retired):
                files.remove_owned_folder(self._spark, path)
                self._written.remove(path)
            self._retired = [part.path for part in absorbed]
