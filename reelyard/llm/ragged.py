"""Variable-length lists stored as flat values and offsets, for vectorized NumPy operations across rows."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one ``[start, end)`` row for each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def list_of_structs(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow ``list<struct>`` array from list offsets and flat field arrays."""
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length lists, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Self:
        """Build from an Arrow list array of numbers or booleans."""
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False),
            sizes_to_offsets(lists.value_lengths().to_numpy()),
        )

    @classmethod
    def of_records(cls, lists: pa.ListArray) -> Self:
        """Build from an Arrow list array of structs with integer fields. Each struct becomes a row of ``values``."""
        return cls(
            np.column_stack(lists.flatten().flatten()),
            sizes_to_offsets(lists.value_lengths().to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray | None = None) -> np.ndarray:
        """Reduce each list with ``ufunc``, optionally over other ``values`` with the same offsets.

        Empty lists reduce to zero.
        """
        values = self.values if values is None else values
        non_empty = self.sizes > 0
        reduced = np.zeros((len(self), *values.shape[1:]), values.dtype)
        reduced[non_empty] = ufunc.reduceat(values, self.offsets[:-1][non_empty])
        return reduced

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def where(self, mask: np.ndarray) -> Self:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sorted_with_repeats(self) -> tuple[Self, np.ndarray]:
        """Return the sorted lists and a mask of the values that equal the previous value in their list."""
        sorted_lists = RaggedArray(self.values.copy(), self.offsets)
        for values in sorted_lists:
            values.sort()
        is_duplicate = np.zeros(len(self.values) + 1, bool)
        is_duplicate[1:-1] = sorted_lists.values[1:] == sorted_lists.values[:-1]
        is_duplicate[self.offsets] = False
        return sorted_lists, is_duplicate[:-1]

    def distinct(self) -> Self:
        """Sort and deduplicate each list."""
        sorted_lists, is_duplicate = self.sorted_with_repeats()
        return sorted_lists.where(~is_duplicate)
