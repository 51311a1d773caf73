"""A table that a stream appends to, one part per micro-batch.

If a job stops while it writes a batch, the stream runs that batch again, and the
new rows take the place of the old ones. Readers combine the batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetlens.outputs import replace_folder


def run_stream(rows: DataFrame, reduce: Callable[[DataFrame], DataFrame], table_dir: str, checkpoint_dir: str) -> None:
    """Reduce and write every batch available now, then stop; a later run goes on from there."""
    query = (
        rows.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: replace_folder(reduce(batch), f"{table_dir}/batch={batch_id}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
