"""Range lookups that use a binned equi-join instead of a nested loop join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.evaluation import evaluate_once

# Candidate grid cell widths, as powers of two.
CELL_BITS = (8, 12, 16, 20, 24, 32, 63)

# Maximum average number of cells per range. The finest grid within this limit is used.
CELLS_PER_RANGE = 4

# Maximum number of index rows to broadcast.
BROADCAST_ROWS = 2_000_000


def explode_grid_cells(start: str, end: str, cell_bits: int) -> Column:
    """Explode a range into the grid cells it overlaps, using a cell width of 2**cell_bits."""
    return F.explode(
        F.sequence(F.shiftright(start, cell_bits), F.shiftright(end, cell_bits))
    )


class RangeIndex:
    """An index of inclusive ranges with distinct starts, keyed by the grid cells they overlap.

    Ranges may nest and overlap; if several contain a value, the one with the greatest start is
    used. Building the index scans the ranges once to choose the cell width and join strategy.
    """

    def __init__(
        self,
        ranges: DataFrame,
        start: str,
        end: str,
        max_broadcast_rows: int = BROADCAST_ROWS,
    ):
        ranges = ranges.withColumnsRenamed({start: "_start", end: "_end"}).where(
            "_start <= _end"
        )
        range_count, *index_sizes = ranges.selectExpr(
            "count(*)",
            *(
                f"coalesce(sum(double(_end >> {bits}) - (_start >> {bits}) + 1), 0)"
                for bits in CELL_BITS
            ),
        ).first()
        self.cell_bits, size = next(
            (bits, size)
            for bits, size in zip(CELL_BITS, index_sizes)
            if size <= CELLS_PER_RANGE * range_count
        )
        self.cells = ranges.withColumn(
            "_cell", explode_grid_cells("_start", "_end", self.cell_bits)
        )
        self._strategy = "broadcast" if size <= max_broadcast_rows else "merge"

    def lookup(self, df: DataFrame, value: Column) -> DataFrame:
        """Add the matching range's other columns to each row, or nulls if none contains `value`.

        Each row is joined to the ranges in its cell that contain the value, then an anti join
        keeps only the match with the greatest start. There is no aggregation, so `df` needs no key
        and may be streaming. A broadcast index avoids a shuffle; a larger one uses a sort-merge
        join on the cell, where adaptive query execution splits skewed partitions.
        """
        index = self.cells.hint(self._strategy)
        other_ranges = index.selectExpr(
            "_cell AS _rival_cell", "_start AS _rival_start", "_end AS _rival_end"
        )
        cell_expr = f"(_number >> {self.cell_bits})"
        in_range = f"_cell = {cell_expr} AND _start <= _number AND _number <= _end"
        has_later_match = (
            f"_rival_cell = {cell_expr} AND _rival_start <= _number AND _number <= _rival_end "
            "AND _rival_start > _start"
        )
        return (
            df.withColumn("_number", evaluate_once(value))
            .join(index, F.expr(in_range), "left")
            .join(other_ranges, F.expr(has_later_match), "left_anti")
            .drop("_number", "_cell", "_start", "_end")
        )
