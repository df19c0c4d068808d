"""Row-by-row recurrences that window functions cannot express, such as a moving average or a greedy throttle.

Rows are streamed in Arrow batches, so a group is never held in memory. Use these recurrences through
``OrderedGroups.scan``, which sorts the rows and splits hot groups into slices.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, count, groupby, islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructField, StructType

from boxsift.functions.python import (
    TypeLike,
    resolve_arrow_type,
    iter_key_runs,
    to_spark_type,
    to_values,
)
from boxsift.sources.scratch import materialize

MAX_GUESSING_PASSES = 5

FoldedBatches = Iterator[tuple[pa.RecordBatch, Any, dict[tuple, Any]]]


@dataclass(frozen=True)
class Recurrence:
    """Applies ``state = step(state, values)`` to each row in order, where ``values`` is the tuple of its ``inputs``.

    A group's initial state is None, or the ``seed`` column of its first row. States are numbers, booleans or
    tuples. Each row gets the state after its step, or the state before it if ``before`` is set.
    """

    step: Callable[[Any, tuple], Any]
    inputs: Sequence[str]
    state_type: TypeLike
    seed: str | None = None
    before: bool = False
    forecast: Callable[..., Callable[[Any], Any]] | None = None
    """Builds a compact initial-to-final state predictor from a slice's ``inputs``. Predictions are verified."""
    handed_on: Callable[[Any], Any] | None = None
    """Extracts the part of the state that the next step reads, if it does not need the full state."""

    def fold(
        self,
        batches: Iterator[pa.RecordBatch],
        piece: Sequence[str],
        entries: Mapping[tuple, Any],
    ) -> FoldedBatches:
        """Yield each batch with its per-row states and the latest state of each segment (rows sharing ``piece``)."""
        current_key, state = None, None
        for batch in batches:
            values = zip(*(to_values(batch[name]) for name in self.inputs))
            seeds = (
                to_values(batch[self.seed]) if self.seed else [None] * batch.num_rows
            )
            states, final_states = [], {}
            for key, start, length in iter_key_runs(batch, piece):
                if key != current_key:
                    seed = seeds[start]
                    current_key = key
                    state = entries.get(
                        key, tuple(seed.values()) if isinstance(seed, dict) else seed
                    )
                history = list(
                    accumulate(chain([state], islice(values, length)), self.step)
                )
                states += history[:-1] if self.before else history[1:]
                final_states[key] = state = (
                    self.handed_on(history[-1]) if self.handed_on else history[-1]
                )
            yield batch, states, final_states


@dataclass(frozen=True)
class MovingAverage:
    """The exponential moving average of ``column``, where ``smoothing`` is the weight of the newest value.

    The first value initialises the average and nulls leave it unchanged. Multiple factors produce an array of
    averages. Each value applies the affine map ``decay * average + offset``. These maps compose, so each batch is
    vectorised and the slices of a hot group need only one pass, regardless of their number.
    """

    column: str
    smoothing: float | Sequence[float]
    before: bool = False

    def __post_init__(self) -> None:
        if not all(0 <= factor <= 1 for factor in np.atleast_1d(self.smoothing)):
            raise ValueError(
                f"A smoothing factor lies between 0 and 1, not at {self.smoothing}."
            )

    @property
    def state_type(self) -> str:
        return "array<double>" if np.ndim(self.smoothing) else "double"

    def fold(
        self,
        batches: Iterator[pa.RecordBatch],
        piece: Sequence[str],
        entries: Mapping[tuple, Any],
    ) -> FoldedBatches:
        """Like ``Recurrence.fold``. A segment's state is its initial value and its cumulative affine map."""
        factors = np.atleast_1d(self.smoothing).astype(float)
        final_states = {}
        for batch in batches:
            keys, starts, lengths = zip(*iter_key_runs(batch, piece))
            is_valid = batch[self.column].is_valid().to_numpy(zero_copy_only=False)
            values = (
                batch[self.column]
                .drop_null()
                .to_numpy(zero_copy_only=False)
                .astype(float)
            )
            # Prepend an extra map to each segment to represent its earlier batches.
            n_valid_before = np.cumsum(is_valid) - is_valid
            run_ids = np.repeat(np.arange(len(keys)), lengths)
            value_starts = n_valid_before[list(starts)]
            map_starts, counts = value_starts + np.arange(len(keys)), np.diff(
                value_starts, append=len(values)
            )
            decay = np.insert(
                np.tile(1 - factors, (len(values), 1)), value_starts, 1, axis=0
            )
            offset = np.insert(values[:, None] * factors, value_starts, 0, axis=0)
            initial, has_state = np.tile(
                np.append(values, 0)[value_starts, None], len(factors)
            ), np.zeros(len(keys), bool)
            for index, key in enumerate(keys):
                if state := final_states.get(key) or entries.get(key):
                    (
                        initial[index],
                        decay[map_starts[index]],
                        offset[map_starts[index]],
                    ), has_state[index] = (state, True)
            _segmented_affine_scan(
                decay, offset, np.arange(len(decay)) - np.repeat(map_starts, counts + 1)
            )

            map_idx = n_valid_before + run_ids + (0 if self.before else is_valid)
            averages = decay[map_idx] * initial[run_ids] + offset[map_idx]
            is_null = (map_idx == map_starts[run_ids]) & ~has_state[run_ids]
            states = zip(
                initial, decay[map_starts + counts], offset[map_starts + counts]
            )
            final_states = {
                key: state if is_set else None
                for key, state, is_set in zip(keys, states, has_state | (counts > 0))
            }
            if np.ndim(self.smoothing):
                list_offsets = np.arange(len(batch) + 1) * len(factors)
                yield batch, pa.ListArray.from_arrays(
                    list_offsets, averages.ravel(), mask=pa.array(is_null)
                ), final_states
            else:
                yield batch, pa.array(averages[:, 0], mask=is_null), final_states


def apply_recurrence(
    rows: DataFrame,
    piece: Sequence[str],
    recurrence: Recurrence | MovingAverage,
    name: str,
    entries: Mapping[tuple, Any] | None = None,
) -> DataFrame:
    """Add the recurrence state as column ``name``. Rows sharing ``piece`` must be contiguous and sorted in a partition.

    ``entries`` holds the initial states of segments that continue an earlier segment.
    """
    state_type = resolve_arrow_type(recurrence.state_type)

    def add_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, states, _ in recurrence.fold(batches, piece, entries or {}):
            yield batch.append_column(name, pa.array(states, state_type))

    return rows.mapInArrow(
        add_states,
        StructType(
            [*rows.schema, StructField(name, to_spark_type(recurrence.state_type))]
        ),
    )


def compute_initial_states(
    rows: DataFrame, piece: Sequence[str], recurrence: Recurrence | MovingAverage
) -> dict[tuple, Any]:
    """Compute the exact initial state of each slice of a hot group. ``piece`` is the slice column, then the keys.

    All slices first run speculatively in parallel as if each started its group, then rerun from their predecessor's
    final state. Once a slice has run from its true initial state, the next slice's is resolved. This converges in
    two or three passes if the initial state stops affecting the result within a slice, as for a throttle after a
    gap or reset. Otherwise it falls back to materialising the slices separately and reading each once, in order.
    """
    if isinstance(recurrence, MovingAverage):
        return _compute_initial_averages(
            rows.select(*piece, recurrence.column), piece, recurrence
        )
    input_df = rows.select(
        *dict.fromkeys([*piece, *recurrence.inputs, *filter(None, [recurrence.seed])])
    )
    final_states = _exit_states(input_df, piece, recurrence, {})
    slices_by_key = _group_slices_by_key(final_states)
    successors = {
        key: successor
        for keys in slices_by_key.values()
        for key, successor in pairwise(keys)
    }

    # Compare states by repr so that NaN equals NaN.
    transitions = {(key, repr(None)): state for key, state in final_states.items()}
    resolved = {keys[0]: None for keys in slices_by_key.values()}
    materialized_df = None
    for n_passes in count(1):
        for key, successor in successors.items():
            if key in resolved and (key, repr(resolved[key])) in transitions:
                resolved[successor] = transitions[key, repr(resolved[key])]
        pending = {
            key: resolved[key]
            for key, successor in successors.items()
            if key in resolved and successor not in resolved
        }
        if not pending:
            return {key: resolved[key] for key in successors.values()}
        if n_passes == 3 and recurrence.forecast:
            final_states = _predict_final_states(
                input_df, piece, recurrence, slices_by_key, resolved
            )
        if n_passes <= MAX_GUESSING_PASSES:
            for key, state in final_states.items():
                successor = successors.get(key)
                if (
                    successor in successors
                    and successor not in resolved
                    and (successor, repr(state)) not in transitions
                ):
                    pending[successor] = state
        is_pending = col(piece[0]).isin({key[0] for key in pending})
        if n_passes <= MAX_GUESSING_PASSES:
            pass_states = _exit_states(
                input_df.where(is_pending), piece, recurrence, pending
            )
        else:
            materialized_df = materialized_df or materialize(
                input_df.withColumn("_row", monotonically_increasing_id()), piece[0]
            )
            sorted_df = (
                materialized_df.where(is_pending)
                .repartition(piece[0])
                .sortWithinPartitions("_row")
            )
            pass_states = _exit_states(sorted_df, piece, recurrence, pending)
        final_states = {key: pass_states[key] for key in pending}
        transitions |= {
            (key, repr(pending[key])): state for key, state in final_states.items()
        }


def _group_slices_by_key(pieces: Iterable[tuple]) -> dict[tuple, list[tuple]]:
    slices_by_key = defaultdict(list)
    for key in sorted(pieces, key=lambda key: key[0]):
        slices_by_key[key[1:]].append(key)
    return slices_by_key


def _compute_initial_averages(
    rows: DataFrame, piece: Sequence[str], average: MovingAverage
) -> dict[tuple, Any]:
    affine_maps = _exit_states(rows, piece, average, {})
    initial_states = {}
    for keys in _group_slices_by_key(affine_maps).values():
        running_avg = None
        for key in keys:
            initial_states[key] = (
                None if running_avg is None else (running_avg, 1.0, 0.0)
            )
            if affine_maps[key]:
                first_value, decay, offset = affine_maps[key]
                running_avg = (
                    decay * (first_value if running_avg is None else running_avg)
                    + offset
                )
    return initial_states


def _predict_final_states(
    rows: DataFrame,
    piece: Sequence[str],
    recurrence: Recurrence,
    slices_by_key: dict,
    resolved: Mapping[tuple, Any],
) -> dict[tuple, Any]:
    """Predict each slice's final state by chaining the per-slice predictors from the resolved initial states."""

    def build_predictors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            (key, batch[start : start + n])
            for batch in batches
            for key, start, n in iter_key_runs(batch, piece)
        )
        for key, chunks in groupby(runs, lambda run: run[0]):
            segment = pa.concat_batches([chunk for _, chunk in chunks]).select(
                recurrence.inputs
            )
            yield pa.record_batch(
                {
                    "forecast": [
                        cloudpickle.dumps((key, recurrence.forecast(*segment.columns)))
                    ]
                }
            )

    predictors = dict(
        pickle.loads(row.forecast)
        for row in rows.mapInArrow(build_predictors, "forecast binary").collect()
    )
    final_states = {}
    for keys in slices_by_key.values():
        state = None
        for key in keys:
            final_states[key] = state = predictors[key](resolved.get(key, state))
    return final_states


def _segmented_affine_scan(
    decay: np.ndarray, offset: np.ndarray, index_in_run: np.ndarray
) -> None:
    """Compose the affine maps of each run in place with an inclusive prefix scan, doubling the stride each step."""
    # Prevent decay from underflowing to 0, so an infinite average stays infinite as in row-by-row evaluation.
    min_decay = np.where(decay.min(axis=0) > 0, np.finfo(float).tiny, 0)
    for stride in 1 << np.arange(int(index_in_run.max()).bit_length()):
        indices = np.flatnonzero(index_in_run >= stride)
        offset[indices] += decay[indices] * offset[indices - stride]
        decay[indices] = np.maximum(decay[indices] * decay[indices - stride], min_decay)


def _exit_states(
    rows: DataFrame,
    piece: Sequence[str],
    recurrence: Recurrence | MovingAverage,
    entries: Mapping[tuple, Any],
) -> dict[tuple, Any]:
    """Collect the final state of each segment: at most one per slice plus one per hot key."""

    def compute_final_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        final_states = {}
        for _, _, batch_states in recurrence.fold(batches, piece, entries):
            final_states.update(batch_states)
        yield pa.record_batch({"exits": [pickle.dumps(final_states)]})

    state_rows = rows.mapInArrow(compute_final_states, "exits binary").collect()
    return {
        key: state
        for row in state_rows
        for key, state in pickle.loads(row.exits).items()
    }
