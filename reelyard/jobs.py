"""Registry of jobs that can be run by name: the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelyard.enrichment import queries as enrichment
from reelyard.learning import queries as learning
from reelyard.plans import queries as plans
from reelyard.quality import queries as quality
from reelyard.reports import queries as reports
from reelyard.revisions import queries as revisions
from reelyard.streaming import queries as streaming

# A job takes a SparkSession and the directory containing the input tables.
Job = Callable[[SparkSession, str], DataFrame]


def get_jobs_by_name() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    return {
        name: job
        for module in (
            plans,
            enrichment,
            quality,
            revisions,
            streaming,
            reports,
            learning,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def accepts_warehouse(job: Job) -> bool:
    """Return whether the job takes a ``warehouse`` parameter for storing its tables."""
    return "warehouse" in inspect.signature(job).parameters
