"""Load pending webhooks and spend into existing catalog tables instead of a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bookyield.operators.keys import filter_by_keys
from bookyield.operators.reuse import materialize
from bookyield.plans import bronze, silver
from bookyield.sinks.existing import ExistingTable
from bookyield.sinks.folders import Folder
from bookyield.sources import manifests
from bookyield.streaming.ingest import to_bronze_rows
from bookyield.streaming.runner import EVERY_MINUTE, start_stream


def append_webhooks(
    table: ExistingTable, files: DataFrame, checkpoint: str, trigger: str = EVERY_MINUTE
) -> StreamingQuery:
    """Append a stream of landing files to `table`, exactly once across restarts.

    A micro-batch left uncommitted at shutdown may or may not have been written. Only that batch is deduplicated
    against the table, skipping files already stored with the same content and account.
    """
    checkpoint_dir = Folder.at(table.spark, checkpoint)
    uncommitted_batches = set((checkpoint_dir / "offsets").names()) - set(
        (checkpoint_dir / "commits").names()
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) in uncommitted_batches:
            batch_df = table.conform(batch_df)
            batch_df = batch_df.exceptAll(
                filter_by_keys(table.read(), batch_df.select("source_file"))
            )
        table.append(batch_df.hint("rebalance"))

    return start_stream(
        to_bronze_rows(files), write_batch, table.name, checkpoint, trigger
    )


def append_spend(
    raw_spend: ExistingTable,
    spend_flat: ExistingTable,
    runs: DataFrame,
    responses: DataFrame,
    log_fn: bronze.LogFn = print,
) -> None:
    """Ingest `runs` into `raw_spend`, incrementally load `spend_flat`, and log a load summary.

    These tables do not track runs, so replaying a run downloads its files again. Its rows are not duplicated
    in `spend_flat`, because they are no longer above the high-water mark.
    """
    fetch_results = materialize(manifests.build_fetch_results(runs, responses))
    raw_spend.append(bronze.downloads(fetch_results))
    spend_flat.append(
        silver.flatten_spend(
            silver.filter_after_watermark(raw_spend.read(), spend_flat.read())
        )
    )
    bronze.log_load_summary(
        bronze.build_run_report(fetch_results), raw_spend.read(), log_fn
    )
