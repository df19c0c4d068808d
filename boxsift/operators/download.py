"""Download a manifest into image folders, persisting a receipt for every URL.

Several URLs can map to the same file name, in which case the last one that can be fetched wins. Nearly all URLs
have no such conflict and are saved directly by the task that fetched them, so their response bodies are neither
staged nor shuffled. Only conflicting URLs keep their body in the receipt; an aggregation then selects the winners,
which are written afterwards. This avoids skew, as no single task handles every URL with a common file name.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from boxsift.functions.python import (
    resolve_arrow_type,
    format_error,
    to_spark_type,
    to_values,
)
from boxsift.functions.urls import (
    file_name,
    is_http_success,
    is_http_error,
    is_valid_file_name,
)
from boxsift.operators.fetch import Fetcher
from boxsift.operators.observe import observe_metrics
from boxsift.operators.receipts import WRITES, Progress, Receipts
from boxsift.operators.skew import join_summary
from boxsift.sources.files import with_file_digest, with_file_size
from boxsift.sources.scratch import materialize
from boxsift.sources.storage import Storage

IMAGES_FOLDER = "images"

_FILE_KEY = ["savepath", "file_name"]
_RESPONSE_COLUMNS = ("n_calls", "http_status", "n_bytes", "body_md5", "error_text")


def download_images(
    targets: DataFrame, receipts: Receipts, fetcher: Fetcher
) -> DataFrame:
    """Download each target's ``original_url`` to ``<savepath>/images``; ``pos`` orders the URLs within a savepath.

    Returns the targets with ``file_name``, the response columns and an ``outcome``: ``unreachable``, ``http_error``,
    ``bad_name``, ``write_error`` with its ``error_text``, ``overwritten`` by a later URL, or ``saved``. A URL that
    already has a response in ``receipts`` is refetched only if its file is needed and was never written, or has
    since been lost or replaced.
    """
    targets = targets.withColumn("file_name", file_name("original_url"))
    run_id = receipts.next_run_id()
    if run_id == 1:
        target_states = targets.withColumns(
            {"in_place": lit(False), "finished": lit(False)}
        )
    else:
        target_states = materialize(
            _with_resume_state(targets, receipts, fetcher.verify_files)
        )
    _fetch_in_batches(_plan_requests(target_states), receipts, fetcher, run_id)

    written_on_fetch = (col("run_id") == run_id) & array_contains(
        col("writes.savepath"), col("savepath")
    )
    target_write = get(
        F.filter("writes", lambda write: write["savepath"] == col("savepath")), 0
    )
    results = materialize(
        _join_receipts(target_states, receipts, "run_id", "writes").select(
            *targets.columns,
            *_RESPONSE_COLUMNS,
            "loses",
            (
                col("holds_body") & ~col("loses") & ~col("in_place") & ~written_on_fetch
            ).alias("to_place"),
            when(written_on_fetch, target_write["error_text"]).alias("own_error"),
        )
    )
    failures = _write_deferred_bodies(
        results.where("to_place"), receipts, fetcher.storage, run_id
    )
    write_error = when(_can_be_saved(), coalesce("own_error", "later_error"))
    outcome = (
        when(col("http_status").isNull(), "unreachable")
        .when(is_http_error(col("http_status")), "http_error")
        .when(~is_valid_file_name(col("file_name")), "bad_name")
        .when(write_error.isNotNull(), "write_error")
        .when(col("loses"), "overwritten")
        .otherwise("saved")
    )
    return (
        join_summary(results, failures, _FILE_KEY, "left")
        .withColumn("error_text", coalesce("error_text", write_error))
        .select(*targets.columns, *_RESPONSE_COLUMNS, outcome.alias("outcome"))
    )


def backfill_receipts(
    responses: DataFrame, savepath: str, receipts: Receipts
) -> DataFrame:
    """Create receipts for existing downloads that have none, and return the matching rows.

    ``responses`` has ``original_url``, ``http_status`` and ``n_bytes``. A response matches if the savepath contains
    a file with the same name and size.
    """
    candidates = responses.withColumns(
        {"savepath": lit(savepath), "file_name": file_name("original_url")}
    )
    files = with_file_digest(candidates.where(_can_be_saved()), _image_uri())
    matched = materialize(files.where(col("file.n_bytes") == col("n_bytes")))
    receipt_columns = {
        "run_id": lit(receipts.next_run_id()),
        "writes": array(struct("savepath", lit(None))).cast(WRITES),
        "n_calls": lit(0),
        "body_md5": col("file.md5"),
        "holds_body": lit(False),
    }
    empty_receipts = receipts.calls.batches.read_batches()
    receipts.calls.upsert(
        empty_receipts.unionByName(
            matched.withColumns(receipt_columns), allowMissingColumns=True
        )
    )
    return matched.select(responses.columns)


def with_saved_file_stats(outcomes: DataFrame) -> DataFrame:
    """Recompute ``n_bytes`` and ``body_md5`` from the saved files. Both are null for URLs that were not saved."""
    files = with_file_digest(outcomes, when(col("outcome") == "saved", _image_uri()))
    return files.withColumns(
        {"n_bytes": col("file.n_bytes"), "body_md5": col("file.md5")}
    ).drop("file")


def find_file_name_conflicts(
    urls: DataFrame, order_column: str, savepath: str
) -> DataFrame:
    """Resolve file name conflicts for each ``original_url``, assuming that every fetch succeeds.

    Adds ``file_name``, ``target_path``, the ``winner_url`` saved to that path, and a ``verdict``: ``bad_name``,
    ``alone``, ``wins`` or ``loses``.
    """
    named_urls = materialize(urls).withColumn("file_name", file_name("original_url"))
    is_valid = is_valid_file_name(col("file_name"))
    conflicts = _aggregate_conflicts(
        named_urls.where(is_valid),
        ["file_name"],
        max_by("original_url", order_column).alias("last_url"),
    )
    verdict = (
        when(~is_valid, "bad_name")
        .when(col("last_url").isNull(), "alone")
        .when(col("last_url") == col("original_url"), "wins")
        .otherwise("loses")
    )
    return join_summary(named_urls, conflicts, "file_name", "left").select(
        "original_url",
        "file_name",
        verdict.alias("verdict"),
        when(is_valid, concat(lit(f"{savepath}/"), _image_path())).alias("target_path"),
        when(is_valid, coalesce("last_url", "original_url")).alias("winner_url"),
    )


def _aggregate_conflicts(
    targets: DataFrame, key_columns: list[str], agg_expr: Column
) -> DataFrame:
    """Compute ``agg_expr`` for each file key shared by more than one target."""
    files = targets.groupBy(key_columns).agg(count("*").alias("n_claims"), agg_expr)
    return files.where(col("n_claims") > 1).drop("n_claims")


def _image_path() -> Column:
    return concat(lit(f"{IMAGES_FOLDER}/"), "file_name")


def _image_uri() -> Column:
    return concat_ws("/", "savepath", _image_path())


def _can_be_saved() -> Column:
    return is_http_success(col("http_status")) & is_valid_file_name(col("file_name"))


def _join_receipts(
    targets: DataFrame, receipts: Receipts, *extra_columns: str
) -> DataFrame:
    """Left join each target to its receipt and add ``loses``, which is true if a later URL overwrites its file."""
    joined = targets.join(
        receipts.calls.read(*_RESPONSE_COLUMNS, "holds_body", *extra_columns),
        "original_url",
        "left",
    )
    conflicts = _aggregate_conflicts(
        joined.where(_can_be_saved()), _FILE_KEY, F.max("pos").alias("winning_pos")
    )
    is_overwritten = coalesce(col("pos") < col("winning_pos"), lit(False))
    return join_summary(joined, conflicts, _FILE_KEY, "left").withColumn(
        "loses", is_overwritten
    )


def _with_resume_state(
    targets: DataFrame, receipts: Receipts, verify_checksum: bool
) -> DataFrame:
    """Add the flags ``in_place`` (the file is already saved) and ``finished`` (no request is needed).

    A file is in place if its URL was the last to write it and its size matches, or its MD5 with ``verify_checksum``.
    """
    joined = join_summary(
        _join_receipts(targets, receipts), receipts.holders(), _FILE_KEY, "left"
    )
    saved_uri = when(col("holder") == col("original_url"), _image_uri())
    if verify_checksum:
        joined = with_file_digest(joined, saved_uri)
        in_place = col("file.md5") == col("body_md5")
    else:
        joined = with_file_size(joined, saved_uri)
        in_place = col("file.n_bytes") == col("n_bytes")
    in_place = coalesce(in_place, lit(False))
    needs_body = _can_be_saved() & ~col("loses") & ~in_place & ~col("holds_body")
    finished = col("http_status").isNotNull() & ~needs_body
    return joined.select(
        *targets.columns, in_place.alias("in_place"), finished.alias("finished")
    )


def _plan_requests(target_states: DataFrame) -> DataFrame:
    """Return one row per URL with its ``finished`` and ``contested`` flags and the ``savepaths`` to write on fetch."""
    conflicts = _aggregate_conflicts(
        target_states, _FILE_KEY, lit(True).alias("contested")
    )
    write_on_fetch = col("contested").isNull() & ~col("in_place")
    return (
        join_summary(target_states, conflicts, _FILE_KEY, "left")
        .groupBy("original_url")
        .agg(
            collect_list(when(write_on_fetch, col("savepath"))).alias("savepaths"),
            (count("contested") > 0).alias("contested"),
            bool_and("finished").alias("finished"),
        )
    )


def _fetch_in_batches(
    requests: DataFrame, receipts: Receipts, fetcher: Fetcher, run_id: int
) -> None:
    requests = materialize(requests)
    n_total, n_finished = requests.agg(count("*"), count_if("finished")).first()
    receipts.publish(Progress(n_total, n_finished))
    n_requested, start_s, next_slot_s = 0, None, 0.0
    for batch in fetcher.in_waves(
        requests.where(~col("finished")), n_total - n_finished
    ):
        responses = fetcher.fetch(
            batch, not_before=next_slot_s, bodies_folder=f"{receipts.folder}/bodies"
        )
        observation = Observation()
        last_start = array_max("calls.start_s")
        new_receipts = _save_responses(responses, fetcher.storage).withColumn(
            "run_id", lit(run_id).cast("bigint")
        )
        receipts.calls.upsert(
            observe_metrics(
                new_receipts,
                observation,
                n=count("*"),
                first=F.min("start_s"),
                last=F.max(last_start),
            )
        )
        n_urls, first_s, last_s = observation.get.values()
        if last_s is not None:
            start_s = first_s if start_s is None else start_s
            next_slot_s = last_s + fetcher.rate.interval
        n_requested += n_urls
        throughput = None if start_s is None else n_requested / (next_slot_s - start_s)
        n_done = n_finished + n_requested
        receipts.publish(
            Progress(
                n_total,
                n_done,
                throughput,
                throughput and (n_total - n_done) / throughput,
            )
        )


def _save_responses(responses: DataFrame, storage: Storage) -> DataFrame:
    can_save = _can_be_saved()
    write_plan = {
        "savepaths": when(can_save, col("savepaths")),
        "holds_body": can_save & col("contested"),
    }
    return _save_bodies(
        responses.withColumn("file_name", file_name("original_url")).withColumns(
            write_plan
        ),
        storage,
    )


def _write_deferred_bodies(
    winners: DataFrame, receipts: Receipts, storage: Storage, run_id: int
) -> DataFrame:
    """Write the files for ``winners`` and return the failed writes, with the error in ``later_error``."""
    join_keys = ["original_url", "body_md5"]
    files = winners.select(
        *join_keys, "file_name", array("savepath").alias("savepaths")
    )
    bodies = (
        receipts.calls.batches.read()
        .where("holds_body")
        .select(*join_keys, "body", "body_uri", "holds_body")
    )
    write_results = _save_bodies(join_summary(bodies, files, join_keys), storage)
    batch = receipts.placements.append(
        write_results.select(
            "original_url", lit(run_id).cast("bigint").alias("run_id"), "writes"
        )
    )
    return (
        receipts.placements.read_batches(batch)
        .select(file_name("original_url").alias("file_name"), inline("writes"))
        .where(col("error_text").isNotNull())
        .groupBy(_FILE_KEY)
        .agg(F.max("error_text").alias("later_error"))
    )


def _save_bodies(df: DataFrame, storage: Storage) -> DataFrame:
    """Write each row's body as ``file_name`` to all its ``savepaths``, recording successes and failures in ``writes``.

    Unless ``holds_body`` is set, the body is dropped from the row, and a body staged in a file is moved into place.
    """
    writes_type = resolve_arrow_type(WRITES)

    def write_body(
        savepath: str,
        path: str,
        body: bytes | None,
        body_uri: str | None,
        can_move: bool,
    ) -> tuple:
        try:
            if body_uri and can_move:
                storage.move(body_uri, f"{savepath}/{path}")
            else:
                storage.write(
                    savepath, path, storage.chunks(body_uri) if body_uri else [body]
                )
        except OSError as error:
            return savepath, format_error(error)
        return savepath, None

    def save_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [
                to_values(batch[name])
                for name in ("savepaths", "file_name", "body", "body_uri", "holds_body")
            ]
            writes, retained_bodies = [], []
            for folders, name, body, body_uri, retain_body in zip(*columns):
                path, move_target = f"{IMAGES_FOLDER}/{name}", (
                    None if retain_body or not folders else folders[-1]
                )
                writes.append(
                    [
                        write_body(folder, path, body, body_uri, folder == move_target)
                        for folder in folders or ()
                    ]
                )
                retained_bodies.append(body if retain_body else None)
            batch = batch.set_column(
                batch.schema.get_field_index("body"),
                "body",
                pa.array(retained_bodies, batch["body"].type),
            )
            yield batch.append_column("writes", pa.array(writes, writes_type))

    return df.mapInArrow(
        save_batches,
        StructType([*df.schema, StructField("writes", to_spark_type(WRITES))]),
    )
