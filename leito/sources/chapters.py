"""The diagnosis-chapter range table (ICD-10 chapters) and its lookup.

The table is a small, fixed dimension: 22 inclusive ranges of three-character
code prefixes. Loading it checks that the ranges are well formed and disjoint,
because overlapping ranges would silently duplicate or misassign admissions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from leito.functions.measures import diagnosis_prefix
from leito.functions.ranges import KeyRange, check_disjoint, range_lookup
from leito.schemas import CHAPTER_SCHEMA


def read_chapter_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a chapter seed CSV with a header row; quoted fields may hold commas."""
    return spark.read.csv(path, header=True, schema=CHAPTER_SCHEMA, quote='"', escape='"')


class ChapterLookup:
    """Validated chapter ranges compiled into a column expression."""

    def __init__(self, rows: list[tuple[str, str, str, str]]):
        self.rows = rows
        self.ranges = check_disjoint(
            [KeyRange(start=s, end=e, values=(ch, desc)) for ch, s, e, desc in rows]
        )

    @classmethod
    def from_dataframe(cls, chapters: DataFrame) -> ChapterLookup:
        """Collect the ranges; being disjoint, they are at most as many as there are code prefixes."""
        rows = chapters.select("chapter", "range_start", "range_end", "description").collect()
        return cls([tuple(r) for r in rows])

    def match(self, diag_princ="diag_princ") -> Column:
        """Struct (chapter, description) of the range holding the code's prefix."""
        return range_lookup(diagnosis_prefix(diag_princ), self.ranges, ("chapter", "description"))

    def chapter(self, diag_princ="diag_princ") -> Column:
        return self.match(diag_princ).getField("chapter")

    def description(self, diag_princ="diag_princ") -> Column:
        return self.match(diag_princ).getField("description")


def load_chapter_seed(chapters: DataFrame) -> DataFrame:
    """Return the chapter table unchanged after checking its ranges.

    Raises ``RangeTableError`` when a range is inverted or two ranges overlap.
    """
    ChapterLookup.from_dataframe(chapters)
    return chapters.select("chapter", "range_start", "range_end", "description")
