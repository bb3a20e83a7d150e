"""Incrementally join streams of challenge acceptances and proofs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.functions.times import week_of
from daybook.operators.frames import union_all
from daybook.operators.intervals import range_join
from daybook.operators.joins import semi_join, anti_join
from daybook.session import run_concurrently
from daybook.storage import Stage
from daybook.warehouse.facts import ATTEMPT_KEYS, is_accepted
from daybook.warehouse.table import Table

# Maximum time from an acceptance to a matching proof. Must not exceed one partition (a week).
PROOF_PERIOD = timedelta(hours=72)

_STEP_SCHEMA = "id string, challenge_id string, user_id string, created_at timestamp_ntz, status string"
_MATCH_SCHEMA = (
    "challenge_logs_id string, confirmation_id string, user_id string, challenge_id string,"
    " accepted_at timestamp_ntz, confirmed_at timestamp_ntz, confirmation_status string"
)


def union_attempt_steps(
    challenge_logs: DataFrame, challenge_confirmations: DataFrame
) -> DataFrame:
    """Union acceptances and proofs into one stream so that a single checkpoint tracks both."""
    columns = ["id", *ATTEMPT_KEYS, "created_at", "status"]
    steps = [
        challenge_logs.filter(is_accepted()).select(
            *columns, *alias_columns(is_proof=F.lit(False))
        ),
        challenge_confirmations.select(*columns, *alias_columns(is_proof=F.lit(True))),
    ]
    return union_all(steps).dropna(subset=[*ATTEMPT_KEYS, "created_at"])


class ProofMatcher:
    """Maintains the `matches` table of acceptances left-joined to proofs within `PROOF_PERIOD`.

    Consumes the output of `union_attempt_steps`. An unmatched acceptance immediately gets one row
    with null proof columns, which is replaced whenever a matching proof arrives. Spark's
    stream-stream outer join could emit that row only after the watermark had passed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        partitioning = {"week": week_of("created_at")}
        self.acceptances = Table(
            spark, f"{root}/acceptances", _STEP_SCHEMA, partitioning
        )
        self.proofs = Table(spark, f"{root}/proofs", _STEP_SCHEMA, partitioning)
        self.matches = Table(
            spark, f"{root}/matches", _MATCH_SCHEMA, {"week": week_of("accepted_at")}
        )

    def __call__(self, steps: DataFrame) -> None:
        def append_steps(is_proof: bool) -> None:
            table = self.proofs if is_proof else self.acceptances
            table.append_unseen(batch_df.filter(F.col("is_proof") == is_proof), "id")

        with Stage.temporary(self.spark) as stage:
            batch_df = stage.keep(steps.distinct())
            run_concurrently(self.spark, append_steps, [False, True])

            week_partitions = self._weeks_around(batch_df, -PROOF_PERIOD)
            affected_df = stage.keep(
                semi_join(
                    self.acceptances.read(week_partitions), batch_df, ATTEMPT_KEYS
                )
            )
            proofs_df = self.proofs.read(self._weeks_around(affected_df, PROOF_PERIOD))
            unaffected_df = anti_join(
                self.matches.read(week_partitions), batch_df, ATTEMPT_KEYS
            )
            self.matches.replace(
                unaffected_df.unionByName(_match_proofs(affected_df, proofs_df)),
                week_partitions,
            )

    def _weeks_around(self, steps: DataFrame, offset: timedelta) -> list[str]:
        timestamps = F.array("created_at", F.col("created_at") + offset)
        return self.acceptances.partitions_of(
            steps.select(F.explode(timestamps).alias("created_at"))
        )


def _match_proofs(acceptances_df: DataFrame, proofs_df: DataFrame) -> DataFrame:
    accepted_df = acceptances_df.select(
        *ATTEMPT_KEYS, *alias_columns(challenge_logs_id="id", accepted_at="created_at")
    )
    proofs_df = proofs_df.select(
        *ATTEMPT_KEYS,
        *alias_columns(
            confirmation_id="id",
            confirmed_at="created_at",
            confirmation_status="status",
        ),
    )
    bounds = ("accepted_at", F.col("accepted_at") + PROOF_PERIOD)
    matched_df = range_join(
        proofs_df, accepted_df, ATTEMPT_KEYS, "confirmed_at", bounds, PROOF_PERIOD / 3
    )
    return union_all(
        [matched_df, anti_join(accepted_df, matched_df, "challenge_logs_id")]
    )
