"""The report-line dimension and its roles in the funding summary.

The dimension is a small, slowly changing table (a few dozen report lines
that do not grow with the data).  ``LineCatalog`` reads it once, checks
that it is that small, and turns it into literal Column expressions: the
code-to-id lookup and the line roles are then evaluated inside generated
code on the fact side with no join at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.schemas import DEPOSIT_BOOK, LOAN_BOOK

# A report-line dimension beyond this many lines is not a report layout;
# refusing it keeps the literal lookups bounded.
MAX_LINES = 10_000

UNKNOWN_ID = -1
UNKNOWN_CODE = "UNKNOWN"
UNKNOWN_NAME = "Not yet classified"


@dataclass(frozen=True)
class Line:
    funding_id: int
    funding_code: str
    funding_name: str
    funding_parent_id: int | None
    funding_level: int
    sort_order: int


def line_side(code: str) -> str:
    """Book of a line: deposits when the trimmed code starts with DP, else loans."""
    return DEPOSIT_BOOK if code.strip(" ").startswith("DP") else LOAN_BOOK


def is_tenor_leaf(line: Line) -> bool:
    """Leaf of a tenor breakdown: level 2 and characters 3-4 of the code are 01."""
    return line.funding_level == 2 and line.funding_code[2:4] == "01"


def is_segment_leaf(line: Line) -> bool:
    """Leaf of a segment breakdown: level 2 and characters 3-4 of the code are 02."""
    return line.funding_level == 2 and line.funding_code[2:4] == "02"


def is_book_line(line: Line) -> bool:
    """Sections (level 0) and groups (level 1) cover their whole book."""
    return line.funding_level in (0, 1)


class LineCatalog:
    """The report lines of one dimension table, held on the driver."""

    def __init__(self, lines: list[Line]):
        self.lines = sorted(lines, key=lambda l: (l.sort_order, l.funding_id))
        self.by_id = {l.funding_id: l for l in self.lines}
        self.by_code = {l.funding_code: l for l in self.lines}

    @classmethod
    def from_frame(cls, lines: DataFrame) -> "LineCatalog":
        rows = lines.select("funding_id", "funding_code", "funding_name", "funding_parent_id",
                            "funding_level", "sort_order").limit(MAX_LINES + 1).collect()
        if len(rows) > MAX_LINES:
            raise ValueError(f"report-line dimension holds more than {MAX_LINES} lines")
        return cls([Line(**r.asDict()) for r in rows])

    # ids -----------------------------------------------------------------
    @property
    def ids(self) -> list[int]:
        return [l.funding_id for l in self.lines if l.funding_id is not None]

    @property
    def report_ids(self) -> list[int]:
        """Lines printed in the report: every line with id >= 1."""
        return [l.funding_id for l in self.lines if l.funding_id is not None and l.funding_id >= 1]

    def id_of(self, code: str) -> int | None:
        line = self.by_code.get(code)
        return None if line is None else line.funding_id

    # literal expressions -------------------------------------------------
    def code_to_id(self, code: Column) -> Column:
        """funding_id of the line whose code equals ``code`` exactly; NULL if none."""
        pairs = [(l.funding_code, l.funding_id) for l in self.lines
                 if l.funding_code is not None and l.funding_id is not None]
        if not pairs:
            return F.lit(None).cast("int")
        mapping = F.create_map(*[F.lit(x) for pair in pairs for x in pair])
        return F.try_element_at(mapping, code).cast("int")

    def id_to_code(self, funding_id: Column) -> Column:
        pairs = [(l.funding_id, l.funding_code) for l in self.lines if l.funding_id is not None]
        if not pairs:
            return F.lit(None).cast("string")
        mapping = F.create_map(*[F.lit(x) for pair in pairs for x in pair])
        return F.try_element_at(mapping, funding_id)

    def is_known_id(self, funding_id: Column) -> Column:
        return funding_id.isin(self.ids) if self.ids else F.lit(False)

    def summary_targets(self, book: Column, funding_id: Column, segment_code: Column) -> Column:
        """Report lines a group of rows contributes to, as an array of ids.

        A row counts in the tenor leaf that carries its funding_id, in the
        segment leaf whose code is its segment code, and in every section
        and group of its book.
        """
        tenor_ids = [l.funding_id for l in self.lines if is_tenor_leaf(l)]
        segment_pairs = [(l.funding_code, l.funding_id) for l in self.lines if is_segment_leaf(l)]
        book_ids = {b: [l.funding_id for l in self.lines
                        if is_book_line(l) and line_side(l.funding_code) == b]
                    for b in (DEPOSIT_BOOK, LOAN_BOOK)}
        tenor = (F.when(funding_id.isin(tenor_ids), funding_id) if tenor_ids
                 else F.lit(None).cast("int"))
        if segment_pairs:
            seg_map = F.create_map(*[F.lit(x) for pair in segment_pairs for x in pair])
            segment = F.try_element_at(seg_map, segment_code).cast("int")
        else:
            segment = F.lit(None).cast("int")

        def id_array(ids):
            return F.array(*[F.lit(i) for i in ids]) if ids else F.array().cast("array<int>")

        books = (F.when(book == DEPOSIT_BOOK, id_array(book_ids[DEPOSIT_BOOK]))
                  .otherwise(id_array(book_ids[LOAN_BOOK])))
        return F.concat(F.array(tenor.cast("int"), segment.cast("int")), books.cast("array<int>"))

    def report_id_array(self) -> Column:
        return F.array(*[F.lit(i) for i in self.report_ids]).cast("array<int>")

    def code_column(self, funding_id: Column) -> Column:
        return self.id_to_code(funding_id)
