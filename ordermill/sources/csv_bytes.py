"""Byte-range operations for splitting a CSV file, run in the executors' Python workers.

They only find record boundaries; Spark parses the fields. This module is serialized with the job.

Whether a byte is inside quotes depends on the preceding runs of consecutive quotes. An even-length run
leaves the state unchanged. An odd-length run after a comma or line ending toggles it. Any other odd-length
run resets it to unquoted: it either closes a quoted field or is literal text in an unquoted one, like the
inch mark in ``26" wheel``.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BLOCK_BYTES = 4 << 20
_LINE_BYTES = 64 << 10
_QUOTE, _CR, _LF = b'"\r\n'
_SEPARATORS = list(b",\r\n")
# Spark's single-record CSV parser treats this character as a line separator.
_RESERVED_CHAR_BYTES = chr(0xFFFF).encode()


class RangeScan(NamedTuple):
    """Scan results for a byte range, indexed by initial state: 0 is outside quotes, 1 is inside."""

    ends_inside: list[bool]
    is_regular: list[bool]


class _Block:
    """A block of file bytes and the offsets of its quote runs. Block boundaries never split a run."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self.padded = file.read_at(stop - start + 3, start - 1) + b"\n"
        shifted = (
            np.frombuffer(self.padded, np.uint8, stop - start, shift)
            for shift in range(3)
        )
        self.before, self.data, self.after = shifted
        quotes = np.flatnonzero(self.data == _QUOTE)
        self._firsts, run_ends = (
            quotes[self.before[quotes] != _QUOTE],
            quotes[self.after[quotes] != _QUOTE],
        )
        self._is_odd = (run_ends - self._firsts) % 2 == 0
        self._leads = np.isin(self.before[self._firsts], _SEPARATORS)
        self._trails = np.isin(self.after[run_ends], _SEPARATORS)

    def states(self, in_quotes: bool) -> np.ndarray:
        """Return the initial quote state followed by the state after each run (True is inside quotes)."""
        toggles = np.cumsum(np.append(in_quotes, self._is_odd & self._leads))
        resets = np.append(False, self._is_odd & ~self._leads)
        return (toggles - np.maximum.accumulate(toggles * resets)) % 2 == 1

    def outside(self, mask: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return the offsets of the bytes selected by ``mask`` that are outside quotes."""
        offsets = np.flatnonzero(mask)
        return offsets[~states[np.searchsorted(self._firsts, offsets)]]

    def closes_mid_field(self, states: np.ndarray) -> bool:
        return bool(((states[:-1] | self._leads) & ~states[1:] & ~self._trails).any())


def scan_range(
    file: pa.NativeFile, start: int, stop: int, columns: Sequence[str]
) -> RangeScan:
    """Track the quote state through a byte range for both possible initial states.

    A range is regular if closing quotes occur only at the end of a field and each record ends in CRLF or
    the header's line ending: after a CRLF header, Spark's multiline reader may treat a bare LF as data.
    A header that doesn't match ``columns`` makes every range irregular.
    """
    header = _read_header(file)
    names = (
        header.decode("utf-8-sig", "replace")
        .removesuffix("\n")
        .removesuffix("\r")
        .lower()
        .split(",")
    )
    name_matches = (
        name in (column.lower(), f'"{column.lower()}"')
        for name, column in zip(names, columns)
    )
    if not header or len(names) != len(columns) or not all(name_matches):
        return RangeScan([False, True], [False, False])
    scan = RangeScan([False, True], [True, True])
    for block in _blocks(file, max(start, len(header)), stop, _BLOCK_BYTES):
        invalid_endings = (block.data == _CR) & (block.after != _LF)
        if header.endswith(b"\r\n"):
            invalid_endings |= (block.data == _LF) & (block.before != _CR)
        for i, in_quotes in enumerate(scan.ends_inside):
            states = block.states(in_quotes)
            scan.ends_inside[i] = bool(states[-1])
            if (
                block.closes_mid_field(states)
                or block.outside(invalid_endings, states).size
            ):
                scan.is_regular[i] = False
        if _RESERVED_CHAR_BYTES in block.padded:
            return RangeScan(scan.ends_inside, [False, False])
    return scan


def read_records(
    file: pa.NativeFile, start: int, stop: int, in_quotes: bool
) -> Iterator[list[bytes]]:
    """Yield the non-empty records that follow a line ending in the range, in batches of a few megabytes.

    The last record is read in full, even if it extends past the end of the range.
    """
    header, partial_record = _read_header(file), None
    for block in _blocks(file, max(start, len(header) - 1), stop, _BLOCK_BYTES):
        (first, *rest), in_quotes = _cut(block, in_quotes)
        if fragments := (
            rest if partial_record is None else [partial_record + first, *rest]
        ):
            *complete_records, partial_record = fragments
            yield _normalize_records(complete_records, header)
    if partial_record is None:
        return
    for block in _blocks(file, stop, file.size(), _LINE_BYTES):
        (first, *rest), in_quotes = _cut(block, in_quotes)
        partial_record += first
        if rest:
            break
    yield _normalize_records([partial_record], header)


def _cut(block: _Block, in_quotes: bool) -> tuple[list[bytes], bool]:
    """Split a block on unquoted line feeds; return the fragments and whether it ends inside quotes."""
    states = block.states(in_quotes)
    data = block.data.tobytes()
    ends = block.outside(block.data == _LF, states).tolist()
    return [
        data[prev_end + 1 : end] for prev_end, end in pairwise([-1, *ends, len(data)])
    ], bool(states[-1])


def _blocks(file: pa.NativeFile, start: int, stop: int, size: int) -> Iterator[_Block]:
    """Yield a byte range as blocks. A quote run belongs to the range and block in which it starts."""
    position = _skip_quote_run(file, start)
    while position < stop:
        end = _skip_quote_run(file, min(position + size, stop))
        yield _Block(file, position, end)
        position = end


def _skip_quote_run(file: pa.NativeFile, position: int) -> int:
    """Return ``position``, advanced to the end of the quote run if it would split one."""
    while file.read_at(2, position - 1) == b'""':
        lookahead = file.read_at(_LINE_BYTES, position)
        position += len(lookahead) - len(lookahead.lstrip(b'"'))
    return position


def _read_header(file: pa.NativeFile) -> bytes:
    """Return the first line with its line ending; empty if the first ``_LINE_BYTES`` bytes have no LF."""
    prefix = file.read_at(_LINE_BYTES, 0)
    return prefix[: prefix.find(b"\n") + 1]


def _normalize_records(records: list[bytes], header: bytes) -> list[bytes]:
    """Drop blank lines and normalize the file's line endings to LF, matching Spark's multiline reader."""
    if header.endswith(b"\r\n"):
        records = [
            record.removesuffix(b"\r").replace(b"\r\n", b"\n") for record in records
        ]
    return list(filter(None, records))
