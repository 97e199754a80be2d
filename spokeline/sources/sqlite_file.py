"""Read tables from an SQLite file using byte-range requests.

The SQLite library can only open local files. The file format (see sqlite.org/fileformat.html)
stores each table as a B-tree of pages ordered by rowid, so a task can fetch only the pages that
contain its rows.
"""

import sqlite3
import struct
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa

ALL_ROWS = (-(2**63), 2**63 - 1)

# File format constants: the signature, table page types and integer widths by serial type.
_SIGNATURE = b"SQLite format 3\0"
_FILE_HEADER_BYTES = 100
_INTERIOR, _LEAF = 5, 13
_INTEGER_BYTES = {1: 1, 2: 2, 3: 3, 4: 4, 5: 6, 6: 8}
_SERIAL_TYPE_CONSTANTS = {0: None, 8: 0, 9: 1}
_FLOAT, _FIRST_SIZED = 7, 12
_ENCODINGS = {1: "utf-8", 2: "utf-16-le", 3: "utf-16-be"}
_MAX_TREE_DEPTH = 40

# Bytes fetched per remote storage request; a multiple of every valid page size.
_BLOCK_BYTES = 1 << 17
_MAX_CACHED_BLOCKS = 128


class SqliteFile:
    """Read-only view of an open SQLite file. Corruption raises one of `decoded.DECODE_ERRORS`."""

    def __init__(self, file: pa.NativeFile):
        self._block = lru_cache(_MAX_CACHED_BLOCKS)(
            lambda block_index: file.read_at(_BLOCK_BYTES, block_index * _BLOCK_BYTES)
        )
        header, self._size = self._block(0), file.size()
        if not header.startswith(_SIGNATURE):
            raise ValueError("not an SQLite file")
        page_size, reserved, change_counter, num_pages, encoding, valid_for = (
            struct.unpack_from(">H2xB3xII24xI32xI", header, len(_SIGNATURE))
        )
        self._page_bytes = 1 << 16 if page_size == 1 else page_size
        self._usable = self._page_bytes - reserved
        self._encoding = _ENCODINGS[encoding]
        if self._usable < 480 or (
            change_counter == valid_for and self._size < num_pages * self._page_bytes
        ):
            raise ValueError("the file is cut off or its header is damaged")
        self._tables = {
            name.lower(): (root_page, ddl)
            for _, (object_type, name, _, root_page, ddl) in self._scan(
                1, *ALL_ROWS, None, 0
            )
            if object_type == "table" and root_page
        }

    def has_table(self, table: str) -> bool:
        return table.lower() in self._tables

    def declare(self, table: str, connection: sqlite3.Connection) -> list[tuple]:
        """Create an empty copy of `table`; return each column's name, type and primary key rank."""
        ddl = self._tables[table.lower()][1]
        if not ddl.startswith("CREATE TABLE "):
            raise ValueError(f"{table} is not a table")
        # The DDL comes from the file and is untrusted: allow column definitions but deny queries.
        connection.set_authorizer(
            lambda action, *_: int(action == sqlite3.SQLITE_SELECT)
        )
        connection.execute(ddl)
        connection.set_authorizer(None)
        return list(
            connection.execute(
                "SELECT name, type, pk FROM pragma_table_info(?)", [table]
            )
        )

    def rows(self, table: str, min_id: int, max_id: int) -> Iterator[tuple[int, list]]:
        """Yield the rowid and stored values of each row from `min_id` to `max_id`, inclusive."""
        return self._scan(self._tables[table.lower()][0], min_id, max_id, None, 0)

    def rows_at(self, table: str, ids: Sequence[int]) -> Iterator[tuple[int, list]]:
        """Yield the rows with the given sorted `ids`, skipping pages that cannot contain them."""
        return self._scan(self._tables[table.lower()][0], *ALL_ROWS, ids, 0)

    def id_ranges(self, table: str, target_rows: int) -> list[tuple[int, int]]:
        """Return inclusive rowid ranges of about `target_rows` rows, from upper B-tree pages."""
        splits = list(self._cuts(self._tables[table.lower()][0], target_rows, 0))
        return list(
            zip([ALL_ROWS[0], *[split + 1 for split in splits]], [*splits, ALL_ROWS[1]])
        )

    def _cuts(self, page_number: int, target_rows: int, depth: int) -> Iterator[int]:
        children = self._node(page_number, depth)[2]
        rows_per_child = self._rows_under_each(children, depth + 1)
        for position, (child, child_max_id) in enumerate(children, start=1):
            if rows_per_child > target_rows:
                yield from self._cuts(child, target_rows, depth + 1)
            if (
                position < len(children)
                and position % max(target_rows // rows_per_child, 1) == 0
            ):
                yield child_max_id

    def _rows_under_each(self, siblings: list[tuple[int, int]], depth: int) -> int:
        """Estimate the rows per subtree as the maximum over a sample of sibling pages."""
        sample = (
            self._node(page, depth) for page, _ in siblings[:: len(siblings) // 3 + 1]
        )
        sizes = (
            len(cells) * self._rows_under_each(children, depth + 1)
            for _, cells, children in sample
        )
        return max([1, *sizes])

    def _scan(
        self,
        page_number: int,
        min_id: int,
        max_id: int,
        ids: Sequence[int] | None,
        depth: int,
    ) -> Iterator[tuple[int, list]]:
        def overlaps_request(lower: int, upper: int) -> bool:
            matches_ids = ids is None or bisect_right(ids, lower) < bisect_right(
                ids, upper
            )
            return lower < max_id and min_id <= upper and matches_ids

        (page, cells, children), lower = self._node(page_number, depth), min_id - 1
        for child, upper in children:
            if overlaps_request(lower, upper := min(upper, max_id)):
                yield from self._scan(
                    child, max(lower + 1, min_id), upper, ids, depth + 1
                )
            lower = upper
        for offset in () if children else cells:
            payload_size, offset = _decode_varint(page, offset)
            row_id, offset = _decode_varint(page, offset)
            if overlaps_request(row_id - 1, row_id):
                yield row_id, self._values(self._payload(page, offset, payload_size))

    def _page(self, page_number: int) -> bytes:
        if not 0 < page_number * self._page_bytes <= self._size:
            raise ValueError(f"page {page_number} lies outside the file")
        block_index, start = divmod((page_number - 1) * self._page_bytes, _BLOCK_BYTES)
        return self._block(block_index)[start : start + self._usable]

    def _node(
        self, page_number: int, depth: int
    ) -> tuple[bytes, tuple, list[tuple[int, int]]]:
        """Return a B-tree page, its cell offsets and, unless a leaf, (child, max rowid) pairs."""
        page = self._page(page_number)
        offset = _FILE_HEADER_BYTES * (page_number == 1)
        page_type, num_cells, rightmost_child = struct.unpack_from(
            ">B2xH3xI", page, offset
        )
        if page_type not in (_INTERIOR, _LEAF) or depth > _MAX_TREE_DEPTH:
            raise ValueError(f"page {page_number} is not part of a table")
        if page_type == _LEAF:
            return page, struct.unpack_from(f">{num_cells}H", page, offset + 8), []
        cells = struct.unpack_from(f">{num_cells}H", page, offset + 12)
        children = [
            (
                int.from_bytes(page[offset : offset + 4]),
                _decode_varint(page, offset + 4)[0],
            )
            for offset in cells
        ]
        return page, cells, [*children, (rightmost_child, ALL_ROWS[1])]

    def _payload(self, page: bytes, offset: int, size: int) -> bytes:
        """Read a row's payload, following overflow pages beyond the format-defined local size."""
        max_local = self._usable - 35
        min_local = (self._usable - 12) * 32 // 255 - 23
        if size <= max_local:
            return page[offset : offset + size]
        if size > self._size:
            raise ValueError("a row is larger than the file")
        local_size = min_local + (size - min_local) % (self._usable - 4)
        end = offset + (local_size if local_size <= max_local else min_local)
        payload = bytearray(page[offset:end])
        overflow_pointer = page[end : end + 4]
        while len(payload) < size:
            page = self._page(int.from_bytes(overflow_pointer))
            overflow_pointer = page[:4]
            payload += page[4 : 4 + size - len(payload)]
        return bytes(payload)

    def _values(self, record: bytes) -> list:
        header_end, header_offset = _decode_varint(record, 0)
        values, offset = [], header_end
        while header_offset < header_end:
            serial_type, header_offset = _decode_varint(record, header_offset)
            if serial_type in _SERIAL_TYPE_CONSTANTS:
                values.append(_SERIAL_TYPE_CONSTANTS[serial_type])
            elif serial_type >= _FIRST_SIZED:
                data = record[
                    offset : (offset := offset + (serial_type - _FIRST_SIZED) // 2)
                ]
                values.append(data.decode(self._encoding) if serial_type % 2 else data)
            elif serial_type == _FLOAT:
                values += struct.unpack(">d", record[offset : (offset := offset + 8)])
            else:
                data = record[offset : (offset := offset + _INTEGER_BYTES[serial_type])]
                values.append(int.from_bytes(data, signed=True))
        if offset != len(record):
            raise ValueError("a row does not match its header")
        return values


def _decode_varint(data: bytes, offset: int) -> tuple[int, int]:
    """Return a signed varint (up to eight 7-bit groups, then 8 bits) and the offset after it."""
    value = 0
    for position in range(offset, offset + 8):
        value = value << 7 | data[position] & 0x7F
        if data[position] < 0x80:
            return value, position + 1
    value = value << 8 | data[offset + 8]
    return value - (value >> 63 << 64), offset + 9
