"""Plan how the queue worker processes a batch of polls.

An archive that loads successfully is marked as processed and its message is acknowledged. A failed archive
stays in the spool, and its message stays on the queue.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.catalog import Catalog
from gaugeline.operators.frames import union_all
from gaugeline.plans.archives import ValidatedArchives, validate_archives
from gaugeline.plans.load_plan import LoadPlan
from gaugeline.sources.queue import POLL_ORDER, worker_requests
from gaugeline.sources.spool import (
    OBJECT_KEY,
    Buckets,
    fetch_archives,
    parse_upload_name,
)
from gaugeline.workspace import materialize

_POLL = f"struct({', '.join(POLL_ORDER)})"
_ERROR_COLUMNS = ["code", "failed_file", "message"]


@dataclass(frozen=True)
class PollBatch:
    """A batch of queue polls. `fetched` holds each requested archive with its error and its first and last poll."""

    requests: DataFrame
    fetched: DataFrame
    archives: ValidatedArchives

    def outcomes(self) -> DataFrame:
        """Return each poll's `outcome`, whether its message is `acknowledged`, and its archive's validation result."""
        outcome = F.expr(f"""
            CASE WHEN outcome IS NOT NULL THEN outcome
                 WHEN code != 'ok' THEN 'failed'
                 WHEN first_poll = {_POLL} THEN 'loaded'
                 ELSE 'missing' END""")
        # An idle queue returns mostly empty polls, whose null keys would skew the join into one task.
        without_key = self.requests.filter("object_key IS NULL")
        joined = self.requests.filter("object_key IS NOT NULL").join(
            self.fetched, OBJECT_KEY, "left"
        )
        return (
            union_all([joined, without_key])
            .withColumn("outcome", outcome)
            .select(*self.requests.columns, "uploaded_at", *_ERROR_COLUMNS)
            .withColumn("acknowledged", F.col("outcome").isin("ignored", "loaded"))
        )

    def plan(self) -> LoadPlan:
        """Build a load plan that orders valid archives by their first poll and failed archives by their last.

        A failed archive is retried on every poll that requests it, and the last attempt overwrites earlier ones.
        """
        return self.archives.plan(
            self.fetched.selectExpr(
                "batch_dir", "IF(code = 'ok', first_poll, last_poll)"
            )
        )


def plan_poll_batch(
    polls: DataFrame,
    spool: str | Buckets,
    catalog: Catalog,
    exclude_processed: Callable[[DataFrame], DataFrame] | None = None,
) -> PollBatch:
    """Fetch and validate each requested archive once, regardless of how many polls request it.

    If processed archives remain in the spool, `exclude_processed` must filter them out.
    """
    requests = materialize(worker_requests(polls))
    requested = requests.filter("object_key IS NOT NULL").groupBy(*OBJECT_KEY)
    requested = requested.agg(
        F.expr(f"min({_POLL}) AS first_poll"), F.expr(f"max({_POLL}) AS last_poll")
    )
    archives = fetch_archives(spool, requested)
    validated = validate_archives(
        exclude_processed(archives) if exclude_processed else archives, catalog
    )
    uploaded_at = f"{parse_upload_name('batch_dir')['uploaded_at']} AS uploaded_at"
    fetched = (
        validated.outcomes()
        .selectExpr("batch_dir", *OBJECT_KEY, uploaded_at, *_ERROR_COLUMNS)
        .join(requested, OBJECT_KEY)
    )
    return PollBatch(requests, materialize(fetched), validated)
