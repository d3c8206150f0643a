"""A1 notation: column 1 is A, 26 is Z, 27 is AA, and ``C2:D3`` is a cell range."""

import re
from dataclasses import dataclass
from string import ascii_uppercase, digits
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE_26_DIGITS = (digits + ascii_uppercase)[:26]
_RANGE = re.compile(r"([A-Z]+)([1-9][0-9]*):([A-Z]+)([1-9][0-9]*)?")


def column_letters(col_no: Column) -> Column:
    """Convert a 1-based column number to its letters.

    The first n-letter label is column (26**n - 1) / 25, which is n ones in base 26. Each n-letter
    label encodes the offset from that column as an n-digit base-26 number, with A as zero.
    """
    col_no = col_no.cast("long")
    length = F.length(F.conv(col_no * 25 + 1, 10, 26)) - 1
    first_col_no = F.conv(F.repeat(F.lit("1"), length), 26, 10).cast("long")
    base26_offset = F.lpad(F.conv(col_no - first_col_no, 10, 26), length, "0")
    return F.translate(base26_offset, _BASE_26_DIGITS, ascii_uppercase)


def cell_address(row_no: Column, col_no: Column) -> Column:
    """Format a cell address such as ``AB17``."""
    return F.concat(column_letters(col_no), row_no.cast("string"))


def range_label(top: Column, left: Column, bottom: Column, right: Column) -> Column:
    """Format an inclusive range such as ``C2:D3``, always with both corners."""
    return F.concat(cell_address(top, left), F.lit(":"), cell_address(bottom, right))


def column_number(letters: str) -> int:
    """Convert column letters to a 1-based column number."""
    number = 0
    for letter in letters:
        number = number * 26 + ascii_uppercase.index(letter) + 1
    return number


@dataclass(frozen=True)
class CellRange:
    """An inclusive range of cells. If ``bottom`` is None, it extends to the last row."""

    label: str
    top: int
    left: int
    bottom: int | None
    right: int

    @classmethod
    def parse(cls, label: str) -> Self:
        """Parse a range such as ``C2:D3`` or ``A2:A``; raise ``ValueError`` for anything else."""
        match = _RANGE.fullmatch(label)
        if not match:
            raise ValueError(f"{label!r} is not a range such as 'C2:D3' or 'A2:A'")
        left = column_number(match[1])
        top = int(match[2])
        right = column_number(match[3])
        bottom = int(match[4]) if match[4] else None
        if right < left or (bottom is not None and bottom < top):
            raise ValueError(f"{label!r} does not run from top left to bottom right")
        return cls(label, top, left, bottom, right)

    def contains(self, row_no: Column, col_no: Column) -> Column:
        """Test if a cell is in range, using simple comparisons for Parquet predicate pushdown."""
        row_in_range = (
            row_no >= self.top
            if self.bottom is None
            else row_no.between(self.top, self.bottom)
        )
        return row_in_range & col_no.between(self.left, self.right)
