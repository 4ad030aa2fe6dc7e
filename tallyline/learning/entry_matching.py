"""Linking hand-keyed ledger entries to open items despite a wrong amount, account or date.

Entries that do carry a payment id show what bookkeepers get wrong, such as amounts booked net of a
fee or in thirds. With their id hidden and their time blurred, they are solved cases to learn from.

A clue is a way in which an entry may agree with its payment. The model scores a candidate by its
best clue, the distance in time and how crowded that stretch of time is. The score never rises with
the distance, so only the nearest item under each clue is in the running, and one sorted sweep finds
those without forming pairs. Where either side has no time, the number of items that fit the clue
takes the place of the distance.

However many clues there are, the sweep shuffles a row only twice: with its payer and with its
amount. It is laid on the lines of its clues inside the task that it reaches.
"""

import math
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.clock import duration_micros, epoch_micros, micros_to_millis
from tallyline.functions.columns import any_of, is_true
from tallyline.functions.text import key, normalize_key_column
from tallyline.operators.loose_entries import TOLERANCE
from tallyline.operators.matching import deduplicate_payments
from tallyline.operators.pairing import pair_closest_first, pair_within_groups
from tallyline.plans.lookups import (
    lookup,
    build_key_prefilter,
    semi_join,
    union_by_name,
)
from tallyline.plans.scratch import materialize

MATCH_THRESHOLD = 0.5

# A factor between booked and paid amount becomes a clue once it explains this share of the wrong
# amounts, so there are at most 1 / share of them.
_COMMON_ERROR_MIN_SHARE = 0.05
_AMOUNT_BUCKET_SCALE = 1000

# Shares of the solved cases: kept for testing, left without their payment, far off in time, and
# without a time on the entry or, as often again, on the payment.
_HELD_OUT = 0.2
_ORPHANED = 0.25
_MISDATED = 0.02
_UNDATED = 0.02
_MISDATING_OFFSET = timedelta(days=30)

_MAX_WEIGHT = 50.0
_HOUR_MICROS = duration_micros(timedelta(hours=1))
_LARGE_GAP_MICROS = duration_micros(timedelta(days=730))
_UNBOUNDED_GAP = 1 << 62
_EVIDENCE_COLUMNS = ("clue", "timeless", "room_band", "crowd_band")

# The mean number of rows in a slice of a frequent payer or amount, and of rows per sweeping task.
_SLICE_ROWS = 25_000
_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class Matcher:
    """The usual factors between booked and paid amounts, and a logistic model of the clues."""

    factors: tuple[float, ...]
    weights: tuple[float, ...]
    intercept: float

    def probability(self) -> Column:
        """The chance that a candidate is the entry's payment."""
        terms = (
            weight * value
            for weight, value in zip(self.weights, _feature_columns(self.factors))
        )
        return F.round(1 / (1 + F.exp(-sum(terms) - self.intercept)), 4).alias(
            "probability"
        )

    def best_candidates(self, candidates: DataFrame) -> DataFrame:
        """Each entry's candidate with the highest `probability`."""
        nearness = (-F.col("gap")).alias("nearness")
        met = (name for name in ("line", "at") if name in candidates.columns)
        best = F.max(
            F.struct(self.probability(), nearness, "row_id", *met, *_EVIDENCE_COLUMNS)
        )
        return (
            candidates.groupBy("ledger_id")
            .agg(best.alias("best"))
            .select("ledger_id", "best.*")
        )

    def propose(self, entries: DataFrame, items: DataFrame) -> DataFrame:
        """Each entry's `accepted` item, or else the likeliest free one, which is not likely enough.

        Entries that lose their item to another are offered the remaining ones, until none is left
        that has a likely candidate.
        """
        pool = F.lit(0).alias("pool")
        entries = materialize(
            entries.select("ledger_id", *_comparison_columns("paid_at"), pool)
        )
        items = materialize(
            items.select("row_id", *_comparison_columns("created_at"), pool)
        )
        links = []
        while True:
            best = materialize(
                self.best_candidates(_generate_candidates(entries, items, self.factors))
            )
            if (
                likely := best.where(F.col("probability") >= MATCH_THRESHOLD)
            ).isEmpty():
                return union_by_name(
                    *links, best.withColumn("accepted", F.lit(False))
                ).select("ledger_id", "row_id", "probability", "accepted")
            links.append(materialize(self._share_out(likely, items)))
            entries = materialize(entries.join(links[-1], "ledger_id", "anti"))
            items = materialize(items.join(links[-1], "row_id", "anti"))

    def _share_out(self, likely: DataFrame, items: DataFrame) -> DataFrame:
        """Pair the entries one to one with the items that fit their best clue, closest first.

        A crowd of alike entries is thus served in one pass. An item that is wanted under several
        clues goes to the likeliest entry.
        """
        asking = likely.selectExpr("line", "at", "true AS is_entry", "ledger_id AS id")
        targets = build_key_prefilter(likely, "line")(_build_match_targets(items))
        offered = semi_join(targets, likely, line="line").selectExpr(
            "line", "at", "false AS is_entry", "row_id AS id"
        )
        scored = (
            pair_within_groups(union_by_name(asking, offered), _UNBOUNDED_GAP)
            .join(likely.select("ledger_id", *_EVIDENCE_COLUMNS), "ledger_id")
            .withColumn("gap_band", _log_bucket("gap"))
            .withColumn("probability", self.probability())
            .where(F.col("probability") >= MATCH_THRESHOLD)
        )
        claim = F.max(F.struct("probability", -F.col("gap"), "ledger_id")).alias(
            "claim"
        )
        claimed = scored.groupBy("row_id").agg(claim, F.lit(True).alias("accepted"))
        return claimed.select(
            "claim.ledger_id", "row_id", "claim.probability", "accepted"
        )


def link_entries(matcher: Matcher, entries: DataFrame, items: DataFrame) -> DataFrame:
    """One row per entry with its item, if any, and how the two differ. No item is accepted twice.

    Entries that agree with an item in everything are paired by rule, without a `probability`. The
    model proposes a free item for the others.
    """
    exact = materialize(pair_closest_first(entries, items).drop("gap_ms"))
    proposed = matcher.propose(
        entries.join(exact, "ledger_id", "anti"), items.join(exact, "row_id", "anti")
    )
    links = union_by_name(
        exact.withColumns({"linked_by": F.lit("rule"), "accepted": F.lit(True)}),
        proposed.withColumn("linked_by", F.lit("model")),
    )
    paid = items.select(
        "row_id",
        "payment_id",
        F.struct(*_comparison_columns("created_at")).alias("paid"),
    )
    described = lookup(links, paid, row_id="row_id")
    booked = entries.select("ledger_id", *_comparison_columns("paid_at"))
    return booked.join(described, "ledger_id", "left").select(
        "ledger_id",
        "row_id",
        "payment_id",
        (F.col("tax_id") == F.col("paid.tax_id")).alias("same_payer"),
        (F.col("amount") - F.col("paid.amount")).alias("amount_difference"),
        micros_to_millis(F.abs(F.col("at") - F.col("paid.at"))).alias("gap_ms"),
        "linked_by",
        "probability",
        is_true("accepted").alias("accepted"),
    )


def train_matcher(
    ledger: DataFrame, staged: DataFrame, n_items: int
) -> tuple[Matcher, DataFrame]:
    """Train on the entries that name a staged payment; also gives one row of held-out results.

    The solved cases are dealt into pools of about `n_items` payments, so that they meet as many
    wrong candidates as a hand-keyed entry does among the open items. The baseline is the rule
    alone: the nearest payment of the same payer and amount, if it is within the tolerance.
    """
    solved = materialize(_build_labelled_pairs(ledger, staged))
    factors = _find_common_amount_ratios(solved)
    n_pools = max(round(solved.count() * (1 - _ORPHANED) / max(n_items, 1)), 1)
    pool = F.floor(_draw("pool", "row_id") * n_pools).alias("pool")
    findable = _draw("orphan", "row_id") >= _ORPHANED
    payments = materialize(
        solved.where(findable).select("row_id", "paid.*", pool).distinct()
    )
    found = _generate_candidates(solved.select("*", pool), payments, factors).drop(
        "line", "at"
    )

    truth = solved.select(
        "ledger_id",
        F.col("row_id").alias("true_row_id"),
        findable.alias("findable"),
        (_draw("test", "row_id") < _HELD_OUT).alias("held_out"),
    )
    right = F.col("row_id") == F.col("true_row_id")
    # The fit only counts alike candidates, so only held-out ones are stored with their ids and gap.
    own = (
        F.when(F.col("held_out"), F.col(n)).alias(n)
        for n in ("ledger_id", "row_id", "gap")
    )
    stored = [
        right.cast("double").alias("label"),
        "held_out",
        "gap_band",
        *_EVIDENCE_COLUMNS,
        *own,
    ]
    labelled = materialize(found.join(truth, "ledger_id").select(stored))
    matcher = _fit(labelled.where(~F.col("held_out")), factors)

    def figures(prefix: str, chosen: Column) -> list[Column]:
        n_right = F.count_if(chosen == F.col("true_row_id"))
        return [
            F.try_divide(n_right, F.count(chosen)).alias(f"{prefix}precision"),
            F.try_divide(n_right, F.count_if("findable")).alias(f"{prefix}recall"),
        ]

    tested = labelled.where("held_out")
    by_rule = tested.where("clue = 0 AND NOT timeless").where(
        F.col("gap") <= duration_micros(TOLERANCE)
    )
    results = (
        truth.where("held_out")
        .join(matcher.best_candidates(tested), "ledger_id", "left")
        .join(
            by_rule.selectExpr("ledger_id", "row_id AS rule_row_id"),
            "ledger_id",
            "left",
        )
        .agg(
            F.count("*").alias("n_tested"),
            *figures(
                "", F.when(F.col("probability") >= MATCH_THRESHOLD, F.col("row_id"))
            ),
            *figures("baseline_", F.col("rule_row_id")),
        )
    )
    return matcher, results


def _comparison_columns(time: str) -> list[Column]:
    amount = F.col("amount").cast("decimal(19,4)").alias("amount")
    return [normalize_key_column("tax_id"), amount, epoch_micros(time).alias("at")]


def _draw(purpose: str, row: str) -> Column:
    """A number in [0, 1) that looks random but depends only on the row and the purpose."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(purpose), row), 11) / float(1 << 53)


def _build_labelled_pairs(ledger: DataFrame, staged: DataFrame) -> DataFrame:
    """Entries with a time as rough as a hand-keyed one, and the payment that was really `paid`."""
    paid = F.struct(*_comparison_columns("created_at")).alias("paid")
    payments = (
        deduplicate_payments(staged)
        .dropna(subset="created_at")
        .select("payment_id", "row_id", paid)
    )
    entries = ledger.select(
        "ledger_id", "payment_id", *_comparison_columns("paid_at")
    ).dropna(subset="at")
    misdated = _draw("misdated", "ledger_id") < _MISDATED
    reach = F.when(misdated, duration_micros(_MISDATING_OFFSET)).otherwise(
        duration_micros(TOLERANCE)
    )
    blur = (_draw("later", "ledger_id") - _draw("earlier", "ledger_id")) * reach

    def mostly(row: str, time: Column) -> Column:
        return F.when(_draw(f"undated {row}", row) >= _UNDATED, time)

    return (
        lookup(entries, payments, "inner", payment_id=key("payment_id"))
        .withColumn("at", mostly("ledger_id", F.col("at") + blur.cast("long")))
        .withColumn(
            "paid", F.col("paid").withField("at", mostly("row_id", F.col("paid.at")))
        )
        .drop("payment_id")
    )


def _find_common_amount_ratios(solved: DataFrame) -> tuple[float, ...]:
    factor = F.try_divide(F.col("amount").cast("double"), "paid.amount").alias("factor")
    wrong = solved.where("amount != paid.amount").select(factor).where("factor > 0")
    kinds = wrong.groupBy(_amount_bucket(F.col("factor"))).agg(
        F.count("*").alias("n"),
        F.round(F.percentile_approx("factor", 0.5), 5).alias("typical"),
    )
    usual = kinds.where(
        F.col("n") >= wrong.agg(F.count("*")).scalar() * _COMMON_ERROR_MIN_SHARE
    )
    return tuple(sorted(row.typical for row in usual.where("typical > 0").collect()))


def _amount_bucket(amount: Column) -> Column:
    """A positive amount to within a thousandth of itself."""
    return F.rint(F.log(amount) * _AMOUNT_BUCKET_SCALE).cast("long")


def _blocking_keys(factors: tuple[float, ...]) -> list[Column]:
    """Per clue, best first, a value that an entry shares with the items that fit it, or null."""

    def block(kind: str, *values: Column) -> Column:
        known = ~any_of(value.isNull() for value in values)
        return F.when(known, F.xxhash64(F.lit(kind), "pool", *values))

    payer = F.col("tax_id")
    amount = F.col("amount").cast("double")
    return [
        block("payer and amount", payer, amount),
        *(
            block("payer and size", payer, _amount_bucket(amount / factor))
            for factor in factors
        ),
        block("payer", payer),
        block("amount", amount),
    ]


def _subblock_types(own: str, other: str) -> Column:
    """The kinds of line on which a row meets all rows of the other side that share a block.

    Dated rows meet on the block's timeline. Each side has a further, timeless line on which its
    undated rows meet everybody.
    """
    first = F.when(F.isnotnull("at"), "dated").otherwise(f"undated {own}")
    return F.array(first, F.lit(f"undated {other}"))


def _explode_to_subblocks(rows: DataFrame, blocks: Column, kinds: Column) -> DataFrame:
    """Put each row on a `line` of each of its `kinds` in each of its `blocks`, one per `clue`."""
    timeless = F.col("kind") != "dated"
    at = F.when(timeless, 0).otherwise(F.col("at"))
    return (
        rows.select("*", F.posexplode(blocks).alias("clue", "block"))
        .dropna(subset="block")
        .withColumn("kind", F.explode(kinds))
        .withColumns(
            {"line": F.xxhash64("block", "kind"), "at": at, "timeless": timeless}
        )
    )


def _build_match_targets(items: DataFrame) -> DataFrame:
    lined = _explode_to_subblocks(
        items, F.array(*_blocking_keys((1.0,))), _subblock_types("items", "entries")
    )
    return lined.select("row_id", "line", "at")


def _generate_candidates(
    entries: DataFrame, items: DataFrame, factors: tuple[float, ...]
) -> DataFrame:
    """Each entry's nearest items, with their best `clue`, their `gap` and how many rivals exist.

    Both sides are read several times, so they should be stored ones.
    """
    values = ["pool", "tax_id", F.col("amount").cast("double"), "at"]
    rows = union_by_name(
        entries.select("ledger_id", *values), items.select("row_id", *values)
    )
    n_tasks = max(
        rows.count() // _ROWS_PER_TASK,
        rows.sparkSession.sparkContext.defaultParallelism,
    )

    def offer(side: str) -> Column:
        gap = F.abs(F.col(f"{side}.at") - F.col("at")).alias("gap")
        return F.when(F.isnotnull(side), F.struct(gap, f"{side}.row_id"))

    timeless = F.col("timeless")
    room = F.least(F.col("later.at") - F.col("earlier.at"), F.lit(_LARGE_GAP_MICROS))
    nearest = (
        _find_adjacent_items(rows, factors, n_tasks)
        .withColumns(
            {"nearest": F.least(offer("earlier"), offer("later")), "room": room}
        )
        .dropna(subset=["ledger_id", "nearest"])
        .withColumn("room_band", _log_bucket("room"))
        .withColumn(
            "crowd_band", F.when(timeless, F.rint(F.log2("n_items"))).otherwise(0.0)
        )
        .select("ledger_id", "nearest.*", *_EVIDENCE_COLUMNS, "line", "at", "task")
    )
    # Most clues lead to the same item, so each task merges its own finds before they are shuffled.
    found = _deduplicate_candidates(nearest, "task").repartition(n_tasks, "ledger_id")
    return _deduplicate_candidates(found).withColumn("gap_band", _log_bucket("gap"))


def _deduplicate_candidates(found: DataFrame, *within: str) -> DataFrame:
    """One row per entry and item. `line` and `at` are picked apart, so they cost only if used."""
    best = F.min(F.struct(*_EVIDENCE_COLUMNS, "gap")).alias("best")
    met = F.min_by(
        F.struct("line", "at"), F.struct(*_EVIDENCE_COLUMNS, "gap", "line", "at")
    ).alias("met")
    merged = found.groupBy("ledger_id", "row_id", *within).agg(best, met)
    return merged.select("ledger_id", "row_id", "best.*", "met.*")


def _find_adjacent_items(
    rows: DataFrame, factors: tuple[float, ...], n_tasks: int
) -> DataFrame:
    """The rows on their lines, with the `earlier` and the `later` item and the line's `n_items`."""

    def blocks_of(clues: list[Column]) -> Column:
        *of_payer, of_amount = clues
        return F.array(*of_payer, F.when(F.isnull("tax_id"), of_amount))

    is_item = F.isnotnull("row_id")
    blocks = F.when(is_item, blocks_of(_blocking_keys((1.0,)))).otherwise(
        blocks_of(_blocking_keys(factors))
    )
    kinds = F.when(is_item, _subblock_types("items", "entries")).otherwise(
        _subblock_types("entries", "items")
    )
    dealt = _assign_partitions(rows, n_tasks)
    borrowed = _get_boundary_items(
        _explode_to_subblocks(dealt.dropna(subset="slice"), blocks, kinds)
    )
    gathered = union_by_name(dealt, borrowed).repartitionById(n_tasks, "task")
    lined = _explode_to_subblocks(
        gathered, F.coalesce("blocks", blocks), F.coalesce("kinds", kinds)
    )

    along = Window.partitionBy("line", "task").orderBy("at", "row_id")
    whole = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return lined.withColumn(
        "item", F.when(is_item, F.struct("at", "row_id"))
    ).withColumns(
        {
            "earlier": F.expr("lag(item) IGNORE NULLS").over(along),
            "later": F.expr("lead(item) IGNORE NULLS").over(along),
            "n_items": F.coalesce(
                F.max("n_items").over(whole), F.count("row_id").over(whole)
            ),
        }
    )


def _assign_partitions(rows: DataFrame, n_tasks: int) -> DataFrame:
    """Give each row the `task` of its payer, and a copy without a payer that of its amount.

    A payer or an amount is cut at every row that a hash picks, so even a crowd at one instant
    spreads over the tasks. Its parts are numbered in time order as `slice`, null if it is uncut.
    """
    payers = F.array_distinct(F.array("tax_id", F.lit(None)))
    copies = (
        rows.withColumn("tax_id", F.explode(payers))
        .dropna(how="all", subset=["tax_id", "amount"])
        .withColumn(
            "home",
            F.hash("pool", "tax_id", F.when(F.isnull("tax_id"), F.col("amount"))),
        )
    )
    place = F.struct("at", "row_id", "ledger_id")
    picked = copies.where(F.xxhash64(place) % _SLICE_ROWS == 0)
    cuts = picked.groupBy("home").agg(F.sort_array(F.collect_set(place)).alias("cuts"))

    def bisect(passed: Column, level: Column) -> Column:
        further = passed + F.pow(2, level).cast("int")
        return F.when(F.get("cuts", further - 1) <= place, further).otherwise(passed)

    levels = F.sequence(F.floor(F.log2(F.array_size("cuts"))), F.lit(0))
    task = F.pmod(
        F.col("home").cast("long") + F.coalesce("slice", F.lit(0)), F.lit(n_tasks)
    )
    return (
        copies.join(F.broadcast(cuts), "home", "left")
        .withColumn("slice", F.aggregate(levels, F.lit(0), bisect))
        .select(*rows.columns, "slice", task.cast("int").alias("task"))
    )


def _get_boundary_items(lined: DataFrame) -> DataFrame:
    """What the entries of a slice need from the rest of their line, with its whole `n_items`.

    On a timeline that is the next item beyond either end, and on a timeless line the first item.
    """
    # One number in place of a struct lets the ends be found by hashing, without a sort.
    time = F.when(F.isnotnull("row_id"), F.col("at"))
    order = time * F.lit(Decimal(1 << 64)) + F.col("row_id")
    ends = lined.groupBy("block", "kind", "slice", "task").agg(
        F.struct(
            F.min(time).alias("at"), F.min_by("row_id", order).alias("row_id")
        ).alias("first"),
        F.struct(
            F.max(time).alias("at"), F.max_by("row_id", order).alias("row_id")
        ).alias("last"),
        F.count("row_id").alias("n_own"),
        F.count("ledger_id").alias("n_entries"),
    )
    first, last = (F.when(F.col("n_own") > 0, F.col(end)) for end in ("first", "last"))
    line = Window.partitionBy("block", "kind")
    passed = line.rowsBetween(Window.unboundedPreceding, -1)
    before = F.max(last).over(passed.orderBy("slice"))
    after = F.min(first).over(passed.orderBy(F.desc("slice")))
    dated = F.col("kind") == "dated"
    needed = F.when(dated, F.array(before, after)).otherwise(
        F.array(F.min(first).over(line))
    )
    return (
        ends.withColumns({"needed": needed, "n_items": F.sum("n_own").over(line)})
        .where("n_entries > 0")
        .withColumns({"blocks": F.array("block"), "kinds": F.array("kind")})
        .select("task", "blocks", "kinds", "n_items", F.inline("needed"))
        .dropna(subset="row_id")
    )


def _log_bucket(span: str) -> Column:
    """A span on a coarse logarithmic scale, so that alike candidates can be counted together."""
    return F.rint(F.log1p(F.col(span) / _HOUR_MICROS) * 2) / 2


def _feature_columns(factors: tuple[float, ...]) -> list[Column]:
    """The model's inputs. The first two grow with the gap."""
    gap = F.col("gap_band")
    beyond_tolerance = F.greatest(
        gap - math.log1p(duration_micros(TOLERANCE) / _HOUR_MICROS), F.lit(0.0)
    )
    clues = ((F.col("clue") == clue).cast("double") for clue in range(len(factors) + 3))
    rivals = (
        F.col(name).cast("double") for name in ("room_band", "timeless", "crowd_band")
    )
    return [gap, beyond_tolerance, *rivals, *clues]


def _fit(labelled: DataFrame, factors: tuple[float, ...]) -> Matcher:
    cases = labelled.groupBy("label", "gap_band", *_EVIDENCE_COLUMNS).agg(
        F.count("*").alias("n")
    )
    # A near exact match that is right and a far one that is wrong, so any ledger gives a model.
    prior = labelled.sparkSession.sql(
        "VALUES (1d, 0d, 0, false, 9d, 0d, 1L), (0d, 9d, 0, false, 9d, 0d, 1L)"
    )
    features = _feature_columns(factors)
    rows = cases.union(prior).withColumn(
        "features", array_to_vector(F.array(*features))
    )
    limits = [_MAX_WEIGHT] * len(features)
    model = LogisticRegression(
        weightCol="n",
        regParam=1e-4,
        tol=1e-4,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(limits), [-limit for limit in limits]
        ),
        upperBoundsOnCoefficients=Matrices.dense(
            1, len(limits), [0.0, 0.0, *limits[2:]]
        ),
    ).fit(materialize(rows.hint("rebalance")))
    return Matcher(
        factors, tuple(map(float, model.coefficients.toArray())), model.intercept
    )
