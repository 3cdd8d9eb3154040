"""Replay recorded input through a streaming job to backfill its tables or test a change.

After each load, `start_job(input_dir)` processes all available data and stops, so later loads
resume from the checkpoint. Each load is written in parallel, then moved into the input directory
as a single subdirectory.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.ranking import distributed_row_number
from footfall.sources.scratch import Scratch
from footfall.sources.storage import Location
from footfall.streaming.jobs import Jobs, run_with_restarts

StartJob = Callable[[str], Jobs]


def replay_in_order(
    df: DataFrame,
    arrival_expr: str,
    file_format: str,
    start_job: StartJob,
    num_loads: int = 2,
) -> None:
    """Replay `df` in roughly equal loads, ordered by the numeric SQL expression `arrival_expr`."""
    arrival_time = F.expr(f"double({arrival_expr})")
    probabilities = [i / num_loads for i in range(1, num_loads)]
    boundaries = df.select(arrival_time.alias("time")).approxQuantile(
        "time", probabilities, 0.01
    )
    load_col = sum(
        (F.when(arrival_time > boundary, 1).otherwise(0) for boundary in boundaries),
        F.lit(0),
    )
    _replay_loads(df, {"load": load_col}, file_format, start_job, num_loads)


def replay_files(
    df: DataFrame,
    file_column: str,
    file_format: str,
    start_job: StartJob,
    num_loads: int = 3,
) -> None:
    """Replay `df` in loads of whole files, in name order. Each becomes a folder of part files."""
    file_name = F.coalesce(file_column, F.lit(""))
    ranked_files = distributed_row_number(
        df.select(file_name.alias("name")).distinct(), [], ["name"]
    )
    files_by_load = ranked_files.groupBy(
        F.expr(f"(position - 1) * {num_loads} DIV {ranked_files.count()}")
    )
    load_col = F.lit(0)
    for load_id, first_file in sorted(files_by_load.agg(F.min("name")).collect()):
        load_col = F.when(file_name >= first_file, load_id).otherwise(load_col)
    _replay_loads(
        df, {"load": load_col, "file": file_name}, file_format, start_job, num_loads
    )


def _replay_loads(
    df: DataFrame,
    partition_cols: dict[str, Column],
    file_format: str,
    start_job: StartJob,
    num_loads: int,
) -> None:
    """Stage `df` and run the job once per load. The "text" format writes only the `line` column."""
    spark = df.sparkSession
    data_cols = ["line"] if file_format == "text" else df.columns
    with Scratch(spark, "replay") as scratch:
        staging_dir = f"{scratch.path}/waiting"
        input_dir = f"{scratch.path}/inbox"
        staged_df = df.withColumns(partition_cols).select(*data_cols, *partition_cols)
        staged_df.write.save(staging_dir, file_format, partitionBy=list(partition_cols))
        Location(spark, input_dir).make_folder()
        for load_id in range(num_loads):
            if (load_dir := Location(spark, f"{staging_dir}/load={load_id}")).exists():
                load_dir.move_to(Location(spark, f"{input_dir}/{load_id}"))
            run_with_restarts(lambda: start_job(input_dir))
