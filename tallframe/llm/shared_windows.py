"""Find windows whose min-hashes collide across documents and chain them into candidate ranges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallframe.linalg.arrays import expand_runs
from tallframe.llm.holders import (
    Columns,
    Rows,
    SharedKeyTotals,
    pack_columns,
    unpack_columns,
    map_chunks_with_shared_keys,
)
from tallframe.llm.texts import lengths_to_offsets
from tallframe.scratch import ScratchTables

# Each row packs a document's ``size`` windows. A window's minimum-length passages begin at
# ``starts`` consecutive positions from ``centre - lead``. Within the document, the same min-hash
# first occurs ``since`` positions earlier and last occurs ``until`` positions later.
_WINDOW_FIELDS = (
    "min_hash binary, centre binary, lead binary, starts binary, since binary"
)
WINDOWS_SCHEMA = f"chunk long, doc_id long, size long, {_WINDOW_FIELDS}, until binary"
# A window's source is the first window with the same min-hash.
_SHARED_SCHEMA = (
    f"chunk long, doc_id long, size long, {_WINDOW_FIELDS}, "
    "first_holder binary, source_centre binary, source_until binary"
)
# ``shift`` is the most frequent shift in the chain, with ties broken by the smallest value.
CHAIN_SCHEMA = (
    "doc_id long, min_centre long, max_centre long, "
    "source_doc_id long, min_source_centre long, max_source_centre long, "
    "shift long, crowded_start long, crowded_stop long"
)
_SOURCE_COLUMNS = ("source_centre", "source_until")
_WIDE = ("min_hash", "first_holder")
_NARROW = ("centre", "lead", "starts", "since", "until")

# Row stride used to encode (row, position) as a single sort key.
ROW_SPAN = 2**33


def find_shared_windows(windows: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return the windows in a ``WINDOWS_SCHEMA`` table whose min-hash occurs in another document."""
    map_args = _tally_min_hashes, _with_sources, _SHARED_SCHEMA
    return map_chunks_with_shared_keys(
        windows, F.col("size"), *map_args, scratch, of_first=_SOURCE_COLUMNS
    )


def sort_windows_by_first_start(rows: Rows) -> Columns:
    """Unpack windows, add their ``first`` and ``last`` starts, and sort by ``row`` and ``first``."""
    windows = _unpack_windows(rows)
    windows["first"] = (windows.pop("centre") - windows["lead"]).astype(np.int64)
    windows["centre"] = windows["first"] + windows.pop("lead")
    windows["last"] = windows["first"] + windows.pop("starts") - 1
    return _take(windows, (windows["row"] * ROW_SPAN + windows["first"]).argsort())


def find_overlapping_windows(windows: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return index arrays (i, j) where window i's first start is within window j's interval.

    Windows must be sorted by :func:`sort_windows_by_first_start`. Intervals from the same hash
    function are disjoint, so each function contributes at most one match per window.
    """
    first_keys, last_keys = (
        windows["row"] * ROW_SPAN + windows[name] for name in ("first", "last")
    )
    low = first_keys.searchsorted(first_keys)
    high = first_keys.searchsorted(last_keys, "right")
    return expand_runs(low, high - low), np.arange(len(low)).repeat(high - low)


def find_overlapping_collisions(
    rows: Rows, min_collisions: int, hash_functions: int
) -> Columns:
    """Return non-source windows with a position covered by at least ``min_collisions`` of them.

    Later windows in a min-hash's first document are included, since they can also start runs where
    all hash functions collide. Maximum overlap always occurs at the start of an interval. If all
    functions overlap there, ``crowded_stop`` is the exclusive end of that overlap; otherwise 0.
    """
    windows = sort_windows_by_first_start(rows)
    collisions = _take(
        windows, (windows["doc_id"] > windows["first_holder"]) | (windows["since"] > 0)
    )
    window_idx, covering_idx = find_overlapping_windows(collisions)
    depth = np.bincount(window_idx, minlength=len(collisions["row"]))
    min_last = collisions["last"].copy()
    np.minimum.at(min_last, window_idx, collisions["last"][covering_idx])
    collisions["crowded_stop"] = np.where(depth >= hash_functions, min_last + 1, 0)
    return _take(
        collisions,
        np.bincount(covering_idx[depth[window_idx] >= min_collisions], None, len(depth))
        > 0,
    )


def chain_collisions(collisions: Columns, margin: int) -> Columns:
    """Chain collisions that are close together in both documents into ``CHAIN_SCHEMA`` rows.

    Requires at least one collision.
    """
    is_later = collisions["doc_id"] > collisions["first_holder"]
    anchor = collisions.pop("source_centre")
    collisions["shift"] = np.where(is_later, anchor - collisions["centre"], 0)
    # If a min-hash repeats in both documents, try the corresponding occurrence as well as the first.
    repeat_offsets = np.where(
        is_later, np.minimum(collisions.pop("since"), collisions.pop("source_until")), 0
    )
    collisions = _take(
        collisions, np.append(np.arange(len(repeat_offsets)), repeat_offsets.nonzero())
    )
    collisions["shift"][len(repeat_offsets) :] += repeat_offsets[repeat_offsets != 0]

    order = np.lexsort([collisions[name] for name in ("shift", "first_holder", "row")])
    row, source, shift = (
        collisions[name][order] for name in ("row", "first_holder", "shift")
    )
    band_ids = lengths_to_offsets(
        (np.diff(row) != 0) | (np.diff(source) != 0) | (np.diff(shift) > margin)
    )
    positions = band_ids * ROW_SPAN + collisions["centre"][order]
    band_order = positions.argsort()
    collisions, chain_ids = _take(collisions, order[band_order]), lengths_to_offsets(
        np.diff(positions[band_order]) > 2 * margin
    )
    chain_starts = np.flatnonzero(np.diff(chain_ids, prepend=-1))

    shift_keys, counts = np.unique(
        chain_ids * ROW_SPAN + ROW_SPAN // 2 + collisions["shift"], return_counts=True
    )
    shift_chain_ids = shift_keys // ROW_SPAN
    mode_indices = np.lexsort([-counts, shift_chain_ids])[
        shift_chain_ids.searchsorted(chain_ids[chain_starts])
    ]
    source_centre = collisions["centre"] + collisions["shift"]
    stops = collisions["crowded_stop"]
    full_collision_start = np.minimum.reduceat(
        np.where(stops > 0, collisions["first"], ROW_SPAN), chain_starts
    )
    return {
        "doc_id": collisions["doc_id"][chain_starts],
        "min_centre": np.minimum.reduceat(collisions["centre"], chain_starts),
        "max_centre": np.maximum.reduceat(collisions["centre"], chain_starts),
        "source_doc_id": collisions["first_holder"][chain_starts],
        "min_source_centre": np.minimum.reduceat(source_centre, chain_starts),
        "max_source_centre": np.maximum.reduceat(source_centre, chain_starts),
        "shift": shift_keys[mode_indices] % ROW_SPAN - ROW_SPAN // 2,
        "crowded_start": full_collision_start % ROW_SPAN,
        "crowded_stop": np.maximum.reduceat(stops, chain_starts),
    }


def _unpack_windows(rows: Rows) -> Columns:
    """Unpack the window columns present in ``rows`` and add each window's ``row`` and ``doc_id``."""
    row_indices = np.arange(len(rows)).repeat(rows["size"].to_numpy())
    names = rows.schema.names
    int64_columns = unpack_columns(rows, [name for name in names if name in _WIDE])
    int32_columns = unpack_columns(
        rows, [name for name in names if name in _NARROW + _SOURCE_COLUMNS], np.int32
    )
    return (
        {"row": row_indices, "doc_id": rows["doc_id"].to_numpy()[row_indices]}
        | int64_columns
        | int32_columns
    )


def _take(windows: Columns, selector: np.ndarray) -> Columns:
    indices = selector.nonzero()[0] if selector.dtype == bool else selector
    return {name: values[indices] for name, values in windows.items()}


def _tally_min_hashes(rows: Rows) -> Columns:
    windows = _unpack_windows(rows.drop_columns(["lead", "starts"]))
    first_windows = _take(windows, windows["since"] == 0)
    doc_id_bounds = {
        "first_holder": first_windows["doc_id"],
        "last_holder": first_windows["doc_id"],
    }
    positions = {
        f"source_{name}": first_windows[name].astype(np.int64)
        for name in ("centre", "until")
    }
    return {"key": first_windows["min_hash"]} | doc_id_bounds | positions


def _with_sources(rows: pa.Table, totals: SharedKeyTotals) -> pa.Table:
    windows = _unpack_windows(rows)
    indices, sources = totals.of(windows["min_hash"])
    shared_windows = _take(windows, indices) | {
        name: sources[name].astype(np.int32) for name in _SOURCE_COLUMNS
    }
    shared_windows["first_holder"] = sources["first_holder"]
    sizes = np.bincount(shared_windows["row"], minlength=len(rows))
    metadata = {"chunk": rows["chunk"], "doc_id": rows["doc_id"], "size": sizes}
    return pa.table(
        pack_columns(lengths_to_offsets(sizes), shared_windows) | metadata
    ).filter(sizes > 0)
