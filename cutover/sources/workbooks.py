"""Any number of spreadsheet files as one table, decoded on the executors."""

import marshal
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cutover.functions.workers import register_pickle_by_value, repartition_for_parsing
from cutover.sources.register import SHEET_HEADERS
from cutover.sources.schemas import CATALOG
from cutover.sources.xlsx import read_first_sheet
from cutover.storage.scratch import materialize

register_pickle_by_value(__name__)

OK = "ok"
# A task holds at most this much of a sheet's rows, besides the batch that it fills.
HELD_BYTES = 32 * 2**20
_BATCH_BYTES = 8 * 2**20
# What Python takes for a cell or a row besides its characters.
_CELL_BYTES = 150


@dataclass(frozen=True)
class SheetLayout:
    """What one kind of workbook holds.

    ``file_key`` is the column that numbers the files. ``columns`` are taken from the sheet,
    the first being a row's key; each is found in row 1 by its name or one of ``aliases``.
    """

    kind: str
    file_key: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)


CATALOG_SHEET = SheetLayout(
    "catalog", "file_id", tuple(CATALOG.columns), tuple(CATALOG.required), SHEET_HEADERS
)
STATUS_SHEET = SheetLayout(
    "status", "batch_seq", ("task", "status"), ("task", "status")
)


@dataclass(frozen=True)
class Workbooks:
    """Decoded workbooks: their ``rows``, and a verdict on each file.

    A file gives all its rows or none, and a bad file affects no other. Besides the file and its
    shared texts, a task's memory does not grow with the sheet.
    """

    layout: SheetLayout
    records: DataFrame

    @classmethod
    def decode(
        cls, files: DataFrame, layout: SheetLayout, is_spread: bool = False
    ) -> "Workbooks":
        """Decode a table of the layout's ``file_key``, ``file_path`` and ``file_bytes``.

        The files are first dealt out to all cores, unless the table ``is_spread`` evenly already.
        """
        files = files.select(layout.file_key, "file_path", "file_bytes")
        files = files if is_spread else repartition_for_parsing(files)
        schema = from_arrow_schema(_record_schema(layout))
        return cls(layout, files.mapInArrow(partial(decode_batches, layout), schema))

    def materialized(self) -> "Workbooks":
        """The same workbooks, decoded only once however often they are used."""
        return replace(self, records=materialize(self.records))

    def rows(self) -> DataFrame:
        """The sheet rows with their file, and with their row number as ``row_seq``."""
        rows = self.records.where(F.col("verdict").isNull())
        return rows.select(
            self.layout.file_key, "row_seq", *self.layout.columns, "file_path"
        )

    def audit(self) -> DataFrame:
        """One row per file: its ``verdict``, the ``reason`` for a bad one, and its row counts."""
        return self.records.where(F.col("verdict").isNotNull()).select(
            F.lit(self.layout.kind).alias("file_kind"),
            F.col(self.layout.file_key).alias("file_key"),
            *("file_path", "verdict", "n_rows", "n_without_key", "reason"),
        )

    def unusable(self) -> DataFrame:
        """The ``audit`` of the files that are missing, unreadable or lack a required header."""
        return (
            self.audit().where(F.col("verdict") != OK).drop("n_rows", "n_without_key")
        )


class _ValidatedSheet:
    """A sheet that has been read to its end, so that any damage has shown before the first row.

    Its rows are kept from that reading, packed. Beyond ``HELD_BYTES`` it is read a second time.
    """

    def __init__(self, content: bytes):
        self.header = {}
        self._content = content
        self._kept = []
        # Row numbers normally ascend. Where one comes again, its last place counts.
        self._last_places: dict[int, int] = {}
        highest = n_bytes = 0
        for place, (row_no, cells) in enumerate(read_first_sheet(content)):
            if not 0 < row_no < 2**63:
                raise ValueError(f"there can be no row {row_no}")
            if row_no == 1:
                self.header = cells
            if row_no <= highest:
                self._last_places[row_no] = place
            highest = max(highest, row_no)
            if n_bytes <= HELD_BYTES:
                self._kept.append(marshal.dumps((row_no, cells)))
                n_bytes += len(self._kept[-1]) + _CELL_BYTES
        if n_bytes > HELD_BYTES:
            self._kept = None

    def body(self) -> Iterator[tuple[int, dict[int, str]]]:
        """The number and the cells of every row but the header."""
        is_kept = self._kept is not None
        rows = (
            map(marshal.loads, self._kept)
            if is_kept
            else read_first_sheet(self._content)
        )
        for place, (row_no, cells) in enumerate(rows):
            if row_no != 1 and self._last_places.get(row_no, place) == place:
                yield row_no, cells


def decode_batches(
    layout: SheetLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """What a task does: from batches of a key, a path and the bytes to ``Workbooks.records``."""

    def as_batch() -> pa.RecordBatch:
        return pa.record_batch(list(map(pa.array, zip(*records), schema.types)), schema)

    schema, records, n_bytes = _record_schema(layout), [], 0
    for key, path, content in (
        file for batch in batches for file in zip(*batch.columns)
    ):
        file = key.as_py(), path.as_py()
        for record, size in _decode_file(content.as_py(), layout):
            records.append(file + record)
            n_bytes += size + _CELL_BYTES
            if n_bytes >= _BATCH_BYTES:
                yield as_batch()
                records, n_bytes = [], 0
    if records:
        yield as_batch()


def _record_schema(layout: SheetLayout) -> pa.Schema:
    names = ("verdict", "reason", "n_rows", "n_without_key", "row_seq", *layout.columns)
    texts = dict.fromkeys((layout.file_key, "file_path", *names), pa.string())
    numbers = dict.fromkeys(
        (layout.file_key, "n_rows", "n_without_key", "row_seq"), pa.int64()
    )
    return pa.schema(texts | numbers)


def _decode_file(
    content: bytes | None, layout: SheetLayout
) -> Iterator[tuple[tuple, int]]:
    """A record for each row and then one with the verdict, each with about its bytes."""

    def summary(
        verdict: str, reason: str | None, n_rows: int = 0, n_without_key: int = 0
    ) -> tuple:
        return (
            verdict,
            reason,
            n_rows,
            n_without_key,
            None,
            *[None] * len(layout.columns),
        ), 0

    if content is None:
        yield summary("missing", "the file was not delivered")
        return
    try:
        sheet = _ValidatedSheet(content)
    except MemoryError:
        raise
    except Exception as error:
        # Damage shows as almost any error of the zip, deflate, XML or number parsers.
        yield summary("unreadable", f"{type(error).__name__}: {error}")
        return

    headers = sorted(sheet.header.items(), reverse=True)
    leftmost = {layout.aliases.get(header, header): place for place, header in headers}
    if absent := [name for name in layout.required if name not in leftmost]:
        yield summary("bad_header", f"no header for {', '.join(absent)}")
        return
    places, n_rows, n_without_key = list(map(leftmost.get, layout.columns)), 0, 0
    for row_no, cells in sheet.body():
        n_rows += 1
        n_without_key += places[0] not in cells
        yield (
            None,
            None,
            None,
            None,
            row_no,
            *map(cells.get, places),
        ), _estimate_row_bytes(cells)
    yield summary(OK, None, n_rows, n_without_key)


def _estimate_row_bytes(cells: Mapping[int, str]) -> int:
    return sum(map(len, cells.values())) + _CELL_BYTES * len(cells)
