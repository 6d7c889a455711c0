"""What a stage of a job reports about itself, and how a failed stage stops the others."""

import logging
from collections.abc import Callable, Iterable
from contextvars import ContextVar
from functools import partial, wraps
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buslake.session import side_by_side
from buslake.storage.lake import Quarantine

_LOG = logging.getLogger("buslake")
_FAILURES: ContextVar[list[Exception]] = ContextVar("failures")


class StageReport(NamedTuple):
    """What became of the records that a stage read, and the rows or files that it wrote of them.

    `skipped` records were repeats or had nothing to give. The figures are measured apart from one
    another, so a fault shows as `unexplained` records.
    """

    dataset: str
    stage: str
    read: int
    kept: int
    rejected: int
    skipped: int
    written: int

    @property
    def unexplained(self) -> int:
        """The records that were read but neither kept, rejected nor skipped."""
        return self.read - self.kept - self.rejected - self.skipped


def report_stage(
    dataset: str,
    stage: str,
    read: int,
    kept: int,
    rejected: int = 0,
    skipped: int = 0,
    written: int | None = None,
) -> StageReport:
    """Log a finished stage and return its report. By default each kept record is one written."""
    counts = read, kept, rejected, skipped, kept if written is None else written
    result = StageReport(dataset, stage, *counts)
    level = logging.ERROR if result.unexplained else logging.INFO
    _LOG.log(
        level, "%s to %s: read %d, kept %d, rejected %d, skipped %d, wrote %d", *result
    )
    return result


def stage(step: Callable) -> Callable:
    """Mark a step that does not start once a chain running beside its own has failed."""

    @wraps(step)
    def guarded(*arguments, **options):
        if _FAILURES.get([]):
            raise RuntimeError(
                f"{step.__name__} did not start, since another stage has failed"
            )
        return step(*arguments, **options)

    return guarded


def run_concurrently(
    spark: SparkSession, chains: Iterable[Callable[[], list[StageReport]]]
) -> list[StageReport]:
    """Run chains at once. A failure is raised once running stages end; no other starts."""
    failures = []

    def run(chain: Callable[[], list[StageReport]]) -> list[StageReport]:
        _FAILURES.set(failures)
        try:
            return chain()
        except Exception as failure:
            failures.append(failure)
            return []

    reports = side_by_side(spark, [partial(run, chain) for chain in chains])
    if failures:
        raise failures[0]
    return [one for of_chain in reports for one in of_chain]


def count_total_and_rejected(screened: DataFrame) -> tuple[int, int]:
    """The numbers of all rows and of rejected rows."""
    return tuple(screened.agg(F.count("*"), F.count("reason")).first())


def count_duplicates(rows: DataFrame) -> int:
    """The number of rows that equal an earlier one."""
    return rows.agg(F.count("*") - F.count_distinct(F.struct("*"))).first()[0]


def quarantine_rejected(
    screened: DataFrame, quarantine: Quarantine, source: Column | str = "nome_arquivo"
) -> tuple[int, int]:
    """Put the rejected rows, if any, into the quarantine under their `source`; return the tally."""
    read, rejected = count_total_and_rejected(screened)
    if rejected:
        quarantine.keep(screened, source)
    return read, rejected
