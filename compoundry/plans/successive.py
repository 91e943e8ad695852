"""Two states of the cleaned table, from the files loaded so far and from all landed files, made together.

Most compounds keep the same first line in both states. So lines are shuffled, sorted and written
once for both. Each state then has statistics, record numbers and cleaned columns of its own.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compoundry.operators.dedup import keep_first_of_both
from compoundry.operators.sequence import sort_and_tag_subsets, subset_of
from compoundry.plans.cleaning import Cleaning, drop_blank_structures
from compoundry.schemas import CLEANED_COLUMNS, CSV_COLUMNS, ORDER_COLUMNS

_OLD, _NEW = _STATES = ("_in_old", "_in_new")


class _State(Cleaning):
    """A cleaning run whose surviving rows are known already."""

    def __init__(self, raw: DataFrame, survivors: DataFrame):
        super().__init__(raw)
        self.survivors = survivors


class SuccessiveCleanings:
    """The cleaning runs ``old``, over the rows of some files, and ``new``, over all rows.

    ``files`` lists the files of the old state, each once, in its column ``src_file``.
    """

    def __init__(self, raw: DataFrame, files: DataFrame):
        self.raw, self.files = raw, files

    @cached_property
    def lines(self) -> DataFrame:
        """First copies with a structure in either state, sorted by file order and written once."""
        parsed = Cleaning(self.raw).parsed.select(*ORDER_COLUMNS, *CSV_COLUMNS)
        marked = parsed.join(self.files.select("src_file", F.lit(True).alias(_OLD)), "src_file", "left")
        marked = marked.withColumn(_OLD, F.col(_OLD).isNotNull())
        kept = drop_blank_structures(keep_first_of_both(marked, ["name"], ORDER_COLUMNS, _OLD, _NEW))
        return sort_and_tag_subsets(kept, ORDER_COLUMNS, _STATES, "survivors")

    @cached_property
    def old(self) -> Cleaning:
        return _State(self.raw.join(self.files, "src_file", "left_semi"), subset_of(self.lines, _OLD, _STATES))

    @cached_property
    def new(self) -> Cleaning:
        return _State(self.raw, subset_of(self.lines, _NEW, _STATES))

    def replaced(self) -> tuple[DataFrame, DataFrame]:
        """The cleaned rows, old and new, whose line is in one state only."""
        old, new = self.lines.where(F.col(_NEW).isNull()), self.lines.where(F.col(_OLD).isNull())
        return self.old.cleaned(subset_of(old, _OLD, _STATES)), self.new.cleaned(subset_of(new, _NEW, _STATES))

    def shared(self) -> DataFrame:
        """(old, new): the cleaned rows, as structs, that both states make of the same line."""
        lines = self.lines.where(F.col(_OLD).isNotNull() & F.col(_NEW).isNotNull())
        row = F.struct(*CLEANED_COLUMNS)
        old = self.old.cleaned(subset_of(lines.withColumn("_line", F.struct("*")), _OLD, _STATES), "_line")
        both = subset_of(old.select("_line.*", row.alias("_old")), _NEW, _STATES)
        return self.new.cleaned(both, "_old").select(F.col("_old").alias("old"), row.alias("new"))
