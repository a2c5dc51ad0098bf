"""Executor-side segmented scan over one sorted range of rows, in constant memory.

Rows are structs with a hash of their group key in ``_group``. A segment (``_piece``) is the part of a group within
the range. A segment is open if it may continue in another range or is too long to buffer. The last row of an open
segment holds its partial aggregate, which Spark uses to compute the values that the scan cannot finalize locally.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LOOK_AHEAD_ROWS = 65_536


@dataclass(frozen=True)
class SegmentedScan:
    """A scan defined by the fields to sum, the fields to forward-fill, and a map of total names to summed fields."""

    summed: Sequence[str]
    carried: Sequence[str]
    totals: Mapping[str, str]

    def over(self, batches: Iterator[pa.StructArray]) -> Iterator[pa.StructArray]:
        """Yield batches with each row's running values, totals, ``_piece`` id and ``_ends_open_piece`` flag.

        Totals are final only for closed segments.
        """
        previous, segment_id = None, 0
        for rows, next_group in _rebatch_by_group(batches):
            continues = next_group == rows.field("_group")[-1].as_py()
            out = self._stretch(
                rows, previous, segment_id, continues, ends_range=next_group is None
            )
            previous = out[-1:] if continues else None
            segment_id = out.field("_piece")[-1].as_py() + (not continues)
            yield out

    def _stretch(
        self,
        rows: pa.StructArray,
        previous: pa.StructArray | None,
        segment_id: int,
        continues: bool,
        ends_range: bool,
    ) -> pa.StructArray:
        """Scan one batch. ``previous`` is the preceding row's result, if that row belongs to the first segment."""
        keys = rows.field("_group").to_numpy()
        row_indices = np.arange(len(rows))
        bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        segments = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        first_indices, last_indices, columns = (
            bounds[segments],
            bounds[segments + 1] - 1,
            {},
        )
        for name in self.summed:
            prefix_sums = np.append(0, np.cumsum(rows.field(name).to_numpy()))
            columns[name] = prefix_sums[1:] - prefix_sums[first_indices]
            columns[name][: bounds[1]] += (
                0 if previous is None else previous.field(name)[0].as_py()
            )
        for name in self.carried:
            values = rows.field(name)
            initial = (
                pa.nulls(1, values.type) if previous is None else previous.field(name)
            )
            last_valid = np.maximum.accumulate(
                np.where(values.is_valid(), row_indices + 1, 0)
            )
            crosses_segment = (last_valid <= first_indices) & (segments > 0)
            columns[name] = pa.concat_arrays([initial, values]).take(
                pa.array(last_valid, mask=crosses_segment)
            )
        columns |= {
            total: columns[name][last_indices] for total, name in self.totals.items()
        }

        ends_open_segment = (row_indices == last_indices[0]) & (
            segment_id == 0 or previous is not None
        )
        ends_open_segment[-1] = ends_range or (ends_open_segment[-1] and not continues)
        columns |= {
            "_piece": segment_id + segments,
            "_ends_open_piece": ends_open_segment,
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _rebatch_by_group(
    batches: Iterator[pa.StructArray],
) -> Iterator[tuple[pa.StructArray, int | None]]:
    """Rebatch rows at group boundaries, splitting only oversized groups. Yield each batch with the next row's group."""
    buffered = None
    for batch in filter(len, batches):
        rows = batch if buffered is None else pa.concat_arrays([buffered, batch])
        keys = rows.field("_group").to_numpy()
        split_index = np.flatnonzero(keys != keys[-1]).max(initial=-1) + 1
        if len(rows) - split_index > LOOK_AHEAD_ROWS:
            split_index = len(rows) - 1
        if split_index:
            yield rows[:split_index], int(keys[split_index])
        buffered = rows[split_index:]
    if buffered is not None:
        yield buffered, None
