"""Idempotent ingestion jobs that load each delivered file exactly once.

The `loaded_files` manifest table records each file's name, content fingerprint and load ID. Stored
rows are visible only if the manifest references their load ID, and the manifest is written last.
A file's rows are therefore added or replaced atomically across its table and the quarantine.
"""

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.numbers import zero_if_null
from depotflow.operators.joins import broadcast_if_small
from depotflow.session import materialize, run_concurrently
from depotflow.sinks.tables import Store, StoredTable
from depotflow.sources.delivery import Delivery, extract_delivery_folder

log = logging.getLogger(__name__)

_LOADED_FILES_TABLE = "loaded_files"


class ChangedFileError(ValueError):
    """Raised when a loaded file is redelivered with the same name but different content."""


def quarantine_rejected(store: Store, delivery: Delivery) -> DataFrame:
    """Append the delivery's rejected lines to the quarantine and return all quarantined lines."""
    _load_files(store, delivery, None, replace=False)
    return read_rejected_lines(store)


def load_folder(
    store: Store, delivery: Delivery, folder: str, replace: bool = False
) -> DataFrame:
    """Append a folder's accepted rows to its table, quarantine the rest, and return the table.

    Previously loaded files are skipped. If a file's content has changed, it replaces the previous
    version in both tables. Overwriting loaded rows requires `replace`; without it,
    `ChangedFileError` is raised before anything is written.
    """
    _load_files(store, delivery, folder, replace)
    return read_loaded_rows(store, folder)


def read_loaded_rows(store: Store, folder: str) -> DataFrame:
    """Return the accepted rows from a folder's loaded files."""
    return _read_current_rows(store, store.table(folder))


def read_rejected_lines(store: Store) -> DataFrame:
    """Return the quarantined lines from all loaded files."""
    return _read_current_rows(store, store.quarantine("lines"))


def _load_files(
    store: Store, delivery: Delivery, folder: str | None, replace: bool
) -> None:
    outputs = {store.quarantine("lines"): delivery.rejected}
    if folder is not None:
        accepted_df = (
            delivery.stock_rows() if folder == "stock" else delivery.accepted(folder)
        )
        outputs[store.table(folder)] = accepted_df
    manifest = store.table(_LOADED_FILES_TABLE)
    load_id = F.lit(uuid.uuid4().hex).alias("load_id")
    loaded_count = zero_if_null(
        F.when(extract_delivery_folder() == folder, F.col("accepted_lines"))
    )
    files_df = delivery.files.select(
        "file_name", "fingerprint", loaded_count.alias("loaded"), load_id
    )
    if manifest.exists:
        files_df = _filter_new_or_changed_files(files_df, manifest.read(), replace)
        file_names_df = broadcast_if_small(files_df.select("file_name"))
        outputs = {
            table: df.join(file_names_df, "file_name", "semi")
            for table, df in outputs.items()
        }
        files_df = files_df.unionByName(
            manifest.read().join(file_names_df, "file_name", "left_anti")
        )
    files_df, *_ = run_concurrently(
        store.spark,
        partial(materialize, files_df),
        *(
            partial(table.append, df.select("*", load_id))
            for table, df in outputs.items()
        ),
    )
    manifest.replace(files_df)


def _filter_new_or_changed_files(
    files_df: DataFrame, manifest_df: DataFrame, replace: bool
) -> DataFrame:
    existing_df = manifest_df.select(
        "file_name", F.struct("fingerprint", "loaded").alias("known")
    )
    joined_df = materialize(files_df.join(existing_df, "file_name", "left"))
    is_new_or_changed = ~F.col("known.fingerprint").eqNullSafe(F.col("fingerprint"))
    conflicts_df = joined_df.filter(is_new_or_changed & (F.col("known.loaded") > 0))
    conflict_count, example_file = conflicts_df.agg(
        F.count("*"), F.min("file_name")
    ).first()
    if conflict_count and not replace:
        raise ChangedFileError(
            f"{conflict_count} loaded files, such as {example_file}, have other content now; "
            "rename them if they are new, or load with replace=True if they are corrections"
        )
    if conflict_count:
        log.warning(
            "replacing the rows of %d changed files, such as %s",
            conflict_count,
            example_file,
        )
    has_unloaded_rows = F.col("loaded") > F.col("known.loaded")
    return joined_df.filter(is_new_or_changed | has_unloaded_rows).drop("known")


def _read_current_rows(store: Store, table: StoredTable) -> DataFrame:
    join_keys = ["file_name", "load_id"]
    manifest_df = broadcast_if_small(
        store.table(_LOADED_FILES_TABLE).read().select(*join_keys)
    )
    return table.read().join(manifest_df, join_keys, "semi").drop("load_id")
