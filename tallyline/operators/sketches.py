"""Approximate checks that use bounded-size sketches to avoid the cost of a full join."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyline.functions.clock import day, calendar_date
from tallyline.functions.payment import channel
from tallyline.functions.text import is_not_blank, key, normalize_key_column
from tallyline.operators.matching import flag_recorded, select_payment_ids
from tallyline.operators.receivables import ALL
from tallyline.plans.lookups import lookup, union_by_name

# Standard errors of about 0.8% and 0.4%.
_PAYER_SKETCH_BITS = 14
_ID_SKETCH_BITS = 16

# The relative rank error is at most 1/2,000.
_QUANTILE_ACCURACY = 2_000

_PAYERS_LISTED, _PAYERS_TRACKED = 2_500, 10_000

# Table-wide sketches are pre-aggregated into this many groups, so that no single task has to
# merge a sketch from every input split.
_MERGE_GROUPS = 512

# These give the Bloom filter a false positive rate of about 1 in 700.
_IDS_PER_WORD = 3
_BITS_PER_ID = 6


def build_daily_payer_sketches(staged: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of payers for each day and channel."""
    # Hash first, because the sketch would skip an empty tax id.
    payer_sketch = F.hll_sketch_agg(F.xxhash64(key("tax_id")), _PAYER_SKETCH_BITS)
    return (
        staged.dropna(subset=["tax_id", "created_at"])
        .groupBy(day("created_at").alias("created_on"), channel())
        .agg(F.count("*").alias("n_rows"), payer_sketch.alias("payers"))
    )


def estimate_distinct_payers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payers, cubed by month and channel, from `build_daily_payer_sketches`."""
    return (
        sketches.withColumn("created_month", calendar_date("created_on"))
        .cube("created_month", "channel")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("payers")).alias("n_payers"),
        )
        .fillna(ALL, ["created_month", "channel"])
    )


def estimate_amount_quantiles(staged: DataFrame, *ledgers: DataFrame) -> DataFrame:
    """Estimate monthly amount quantiles, separately for recorded and unrecorded payments."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "amount", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        flag_recorded(staged.dropna(subset=["amount", "created_at"]), *ledgers)
        .groupBy(calendar_date("created_at").alias("created_month"), "recorded")
        .agg(
            F.count("*").alias("n_rows"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def find_frequent_payers(staged: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every payer with at least `min_share` of the rows, and possibly some just below it.

    Each merge group computes its approximate top-k payers. A payer outside the top k accounts for
    at most 1/2,500 of that group's rows, which bounds the error of the summed counts.
    """
    payers = staged.select(normalize_key_column("tax_id")).dropna()
    top_payers = F.expr(f"approx_top_k(tax_id, {_PAYERS_LISTED}, {_PAYERS_TRACKED})")
    return (
        _group_for_merge(payers)
        .agg(top_payers.alias("listed"))
        .select(F.inline("listed").alias("tax_id", "n_rows"))
        .groupBy("tax_id")
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn("n_total", payers.agg(F.count("*")).scalar())
        .where(F.col("n_rows") >= F.col("n_total") * (min_share - 1 / _PAYERS_LISTED))
    )


def estimate_source_overlap(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each pair of tables, estimate the distinct payment id count in each and in both."""
    id_dfs = (
        df.where(is_not_blank("payment_id")).select(key("payment_id").alias(name))
        for name, df in tables.items()
    )
    sketches = (
        _group_for_merge(union_by_name(*id_dfs))
        .agg(
            *(F.theta_sketch_agg(name, _ID_SKETCH_BITS).alias(name) for name in tables)
        )
        .agg(*(F.theta_union_agg(name, _ID_SKETCH_BITS).alias(name) for name in tables))
    )

    def estimate_overlap(table_a: str, table_b: str) -> Column:
        n_a = F.theta_sketch_estimate(table_a)
        n_b = F.theta_sketch_estimate(table_b)
        n_common = F.least(
            F.theta_sketch_estimate(F.theta_intersection(table_a, table_b)), n_a, n_b
        )
        return F.struct(
            F.lit(table_a).alias("table_a"),
            F.lit(table_b).alias("table_b"),
            n_a.alias("n_a"),
            n_b.alias("n_b"),
            n_common.alias("n_common"),
        )

    overlaps = (estimate_overlap(a, b) for a, b in combinations(sorted(tables), 2))
    return sketches.select(F.inline(F.array(*overlaps)))


def bloom_filter_size(n_ids: int) -> int:
    """Return the number of 64-bit words that `ledger_filter` needs for `n_ids` ids."""
    return n_ids // _IDS_PER_WORD + 1


def ledger_filter(n_words: int, *ledgers: DataFrame) -> DataFrame:
    """Build a Bloom filter of the ledgers' payment ids, as a table of 64-bit words `(word, bits)`.

    All bits of an id are in one word, so the filter is built by an aggregate and probed by a join,
    and never has to fit on one machine. Filters of the same size can be merged with `bit_or`.
    """
    ids = select_payment_ids(*ledgers).dropna()
    return ids.groupBy(_bloom_word_index(n_words).alias("word")).agg(
        F.bit_or(_bloom_bit_mask()).alias("bits")
    )


def find_definitely_missing(
    df: DataFrame, bloom_filter: DataFrame, n_words: int
) -> DataFrame:
    """Return rows whose id is not in the Bloom filter; false positives hide a few missing rows."""
    probes = df.withColumn("_bits", _bloom_bit_mask())
    all_bits_set = F.col("bits").bitwiseAND(F.col("_bits")) == F.col("_bits")
    word_index = F.when(F.isnotnull("payment_id"), _bloom_word_index(n_words))
    return lookup(
        probes, bloom_filter, "anti", where=all_bits_set, word=word_index
    ).drop("_bits")


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )


def _bloom_word_index(n_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("word"), key("payment_id")), F.lit(n_words))


def _bloom_bit_mask() -> Column:
    # Each 6-bit chunk of the hash selects one of the word's 64 bits.
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64('bits', rtrim(payment_id)), {6 * n}) & 63))"
        for n in range(_BITS_PER_ID)
    )
    return F.expr(" | ".join(bit_exprs))
