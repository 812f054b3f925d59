"""Merge a load into a stored table exactly once per load ID, without reprocessing earlier loads."""

from collections.abc import Callable, Collection
from contextlib import nullcontext

from pyspark.sql import DataFrame

from hirelens.runtime import materialized
from hirelens.warehouse.store import StoredTable


def merge(
    table: StoredTable,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    load_id: int,
    moving_key: str | None = None,
    target_months: Collection[str] | None = None,
    **metadata,
) -> None:
    """Rewrite the month partitions affected by `updates_df`, unless `load_id` is already committed.

    `merge_fn` receives the union of the updates and those partitions' existing rows, projected to
    the columns of the updates, and returns the rows to write. If an update can move a row to another
    partition, `moving_key` names the join key used to find the row in its old partition. The
    updates must then be unique on that key.

    The updates are materialized to a temporary table and scanned for their months. A caller that
    has already persisted them can skip both steps by passing those months as `target_months`.
    """
    if table.has_load(load_id):
        return
    if table.current() is None:
        table.replace(merge_fn(updates_df), load_id, **metadata)
        return
    with (
        materialized(updates_df) if target_months is None else nullcontext(updates_df)
    ) as updates_df:
        affected_df = updates_df if target_months is None else updates_df.limit(0)
        if moving_key is not None:
            matched_df = table.read().join(updates_df, moving_key, "left_semi")
            affected_df = affected_df.unionByName(
                matched_df.select(*updates_df.columns)
            )
        months = table.months_in(affected_df).union(target_months or ())
        existing_df = table.read(months).select(*updates_df.columns)
        table.replace_months(
            merge_fn(existing_df.unionByName(updates_df)), months, load_id, **metadata
        )
