"""Deduplicate deliveries against those processed by earlier runs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import key
from tallyline.operators.ingest import ACCEPTED, HELD, PAYMENT_COLUMNS, REJECTED
from tallyline.plans.lookups import lookup

REPEATED = "repeated"


@dataclass(frozen=True)
class DedupPolicy:
    """A delivery is a duplicate if its `identity` key was previously staged or got the same verdict.

    When `once` is true, any previous verdict makes it a duplicate.
    """

    identity: Column
    once: Column

    def recall(self, classified: DataFrame, history: DataFrame) -> DataFrame:
        """Add `seen_as`, a bitmask of the verdicts of `history` rows with the same identity.

        Rows loaded outside the store match only by payment id, because their values were produced
        by different rules.
        """
        comparable = history.where("row_id IS NULL OR payment_id IS NOT NULL")
        verdict_mask = F.bit_or(_bit(F.col("verdict"))).alias("seen_as")
        previous_verdicts = comparable.groupBy(self.identity.alias("identity")).agg(
            verdict_mask
        )
        return lookup(classified, previous_verdicts, identity=self.identity)

    def mark(self, classified: DataFrame) -> DataFrame:
        """Set the verdict to `REPEATED` for duplicates in the output of `recall`."""
        verdict = F.col("verdict")
        duplicate_mask = F.when(self.once, -1).otherwise(
            _bit(F.lit(ACCEPTED)).bitwiseOR(_bit(verdict))
        )
        is_duplicate = F.col("seen_as").bitwiseAND(duplicate_mask) != 0
        return classified.withColumn(
            "verdict", F.when(is_duplicate, REPEATED).otherwise(verdict)
        )


def dedup_by_payment_id() -> DedupPolicy:
    """Deduplicate on payment ids previously staged, held or rejected. Null ids never match."""
    return DedupPolicy(key("payment_id"), once=F.lit(True))


def dedup_by_payment_id_or_values() -> DedupPolicy:
    """Like `dedup_by_payment_id`, but fall back to payer, amount and time when the id is null."""
    has_id = F.isnotnull("payment_id")
    fallback_key = F.to_json(
        F.struct(
            "tax_id", "amount", F.col("created_at").cast("string"), *_unparsed_values()
        )
    )
    # Ids are matched without trailing spaces, so appending one prevents key collisions.
    return DedupPolicy(
        F.coalesce(key("payment_id"), F.concat(fallback_key, F.lit(" "))), once=has_id
    )


def dedup_by_record() -> DedupPolicy:
    """Deduplicate on all payment values, so a corrected payment is reprocessed."""
    return DedupPolicy(
        F.struct(*PAYMENT_COLUMNS, *_unparsed_values()), once=F.lit(False)
    )


def _bit(verdict: Column) -> Column:
    bits = (
        F.when(verdict == ACCEPTED, 1)
        .when(verdict == HELD, 2)
        .when(verdict == REJECTED, 4)
    )
    return bits.otherwise(0)


def _unparsed_values() -> list[Column]:
    """Return the raw amount and timestamp where they could not be parsed."""
    raw_columns = {"amount": "transaction_amount", "created_at": "date_created"}
    return [
        F.when(F.isnull(parsed), F.col(raw)).alias(raw)
        for parsed, raw in raw_columns.items()
    ]
