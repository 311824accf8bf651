"""The hours-per-project report kept current as time entries stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame

from opsgraph.operators import reports


def streaming_project_hours(time_stream: DataFrame, clean_projects: DataFrame) -> DataFrame:
    """Distinct streamed entries joined to the static cleaned projects on project and
    customer; each matching pair is emitted once, when its entry first arrives.

    A stream-static inner join needs no state; the static side is re-planned per
    micro-batch (broadcast while small, sort-merge once it is not).
    """
    return reports.project_hours(clean_projects, time_stream.dropDuplicates())
