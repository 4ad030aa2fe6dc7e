"""Secret detection and redaction using only built-in Spark functions.

Three regex patterns detect known secret formats. In addition, every long token is scored by the
log-likelihood ratio of two character-level Markov models: random strings versus identifiers.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import let

RANDOM = "random"

_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CLASSES)
# State 0 is the start state and also represents any character outside the alphabet.
_CLASS_OF_STATE = ["", *(chars for chars in _CLASSES for _ in chars)]
_N_STATES = len(_CLASS_OF_STATE)
_CLASS_WEIGHT = 0.3
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_SPANS_SCHEMA = "array<struct<start: int, rank: int, end: int, kind: string>>"


@dataclass(frozen=True)
class Pattern:
    """A detection rule whose capture `group` is a secret if it has at least `min_length` characters.

    The group must be at the end of the match.
    """

    kind: str
    regex: str
    min_length: int
    group: int = 0


# Match values assigned to sensitive keywords, cloud access key ids, and long hex strings.
_SECRET_KEYWORD = "(?i:(password|passwd|secret|token|api_?key))"
_ASSIGNED_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (
    Pattern("assign", _SECRET_KEYWORD + _ASSIGNED_VALUE, min_length=12, group=2),
    Pattern("access", "AKIA[A-Z0-9]{14,}", min_length=18),
    Pattern("hex", "[0-9a-f]{16,}", min_length=16),
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios in bits (random string versus identifier) per state transition."""

    step_bits: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in bits; positive if it looks random."""
        lookup_table = F.split(F.lit(" ".join(map(repr, self.step_bits))), " ").cast(
            "array<double>"
        )

        def sum_log_ratios(log_ratios: Column) -> Column:
            return F.aggregate(
                _steps(token), F.lit(0.0), lambda acc, idx: acc + log_ratios[idx]
            )

        return let(lookup_table, sum_log_ratios)


def train_randomness_model(
    samples: DataFrame, token_col: str = "token", label_col: str = "is_random"
) -> RandomnessModel:
    """Train on character transition counts, ignoring rows with a null token or label.

    Each Markov model is interpolated with a character-class model (lowercase, uppercase, digits and
    symbols), so unseen characters still get reasonable scores. With no samples, every ratio is 0.
    """
    transitions = samples.select(
        F.col(label_col).cast("boolean"), F.explode(_steps(F.col(token_col)))
    )
    counts = (
        transitions.toDF("label", "step")
        .dropna()
        .groupBy("label", "step")
        .count()
        .collect()
    )
    random_probs, identifier_probs = (
        _transition_probabilities(
            Counter(
                {transition: n for label, transition, n in counts if label == target}
            )
        )
        for target in (True, False)
    )
    return RandomnessModel(
        tuple(
            round(math.log2(p / q), 4) for p, q in zip(random_probs, identifier_probs)
        )
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_bits: float = 12.0,
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `secrets` column with every `(kind, start, end)` span detected in the full text.

    Offsets are in code points, end exclusive. Each of `PATTERNS` finds leftmost non-overlapping
    matches, which are then filtered by length. The `random` kind covers tokens of at least
    `min_length` characters with a log-likelihood ratio of at least `min_bits`. Spans of different
    kinds may overlap; they are sorted by start, then in `PATTERNS` order with `random` last. Null
    and empty texts have no spans. Rows are scanned independently, so duplicates and empty
    DataFrames need no special handling.

    An assignment's span covers only its value, which is the part to redact. With `whole_matches`
    the span starts at the keyword instead; the minimum length still applies to the value.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    token_regex = f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_length},}}={{0,2}}"
    span_arrays = [
        _find_pattern_spans(text, pattern, rank, whole_matches=whole_matches)
        for rank, pattern in enumerate(PATTERNS)
    ]
    span_arrays.append(
        _find_pattern_spans(
            text,
            Pattern(RANDOM, token_regex, min_length),
            len(span_arrays),
            model,
            min_bits,
        )
    )
    sorted_spans = F.sort_array(F.concat(*span_arrays))
    secrets = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn("secrets", secrets)


def redact_secrets(
    scanned_docs: DataFrame, placeholder: str = "<SECRET>", text_col: str = "text"
) -> DataFrame:
    """Replace the spans detected by `find_secrets` with `placeholder`.

    Overlapping or adjacent spans are merged. Texts without secrets, including nulls, are unchanged.
    """
    spans, text = F.col("secrets"), F.col(text_col)

    # With starts and ends sorted independently, any text between the i-th end and the next start
    # is outside every span.
    ends = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    starts = F.concat(F.sort_array(spans["start"]), F.array(F.length(text)))
    gaps = F.filter(
        F.arrays_zip(ends.alias("begin"), starts.alias("end")),
        lambda gap, i: (gap["begin"] < gap["end"]) | (i == 0) | (i == F.size(spans)),
    )

    # UTF-32 is fixed-width, so seeking to any character offset takes constant time.
    def extract_gap(encoded: Column, gap: Column) -> Column:
        part = F.substring(
            encoded, 4 * gap["begin"] + 1, 4 * (gap["end"] - gap["begin"])
        )
        return F.decode(F.concat(F.lit("\ufeff".encode("utf-32-be")), part), "UTF-32")

    utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
    parts = let(
        utf32_text,
        lambda encoded: F.transform(gaps, lambda gap: extract_gap(encoded, gap)),
    )
    redacted = F.when(F.size(spans) > 0, F.array_join(parts, placeholder)).otherwise(
        text
    )
    return scanned_docs.withColumn(text_col, redacted)


def _find_pattern_spans(
    text: Column,
    pattern: Pattern,
    rank: int,
    model: RandomnessModel | None = None,
    min_bits: float = 0.0,
    whole_matches: bool = False,
) -> Column:
    """Return the spans for one pattern, deriving offsets from cumulative match and gap lengths."""

    def get_secret_length(match: Column) -> Column:
        value = (
            F.regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        is_secret = F.length(value) >= pattern.min_length
        if model:
            is_secret &= model.log_ratio(value) >= min_bits
        return F.when(is_secret, F.length(match if whole_matches else value)).otherwise(
            0
        )

    def build_span(end: Column, length: Column) -> Column:
        return F.struct(end - length, F.lit(rank), end, F.lit(pattern.kind))

    def locate_secrets(matches: Column, lengths: Column) -> Column:
        gaps = F.slice(F.split(text, pattern.regex), 1, F.size(matches))
        end_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            _prefix_sums(end_deltas, F.size(matches)), lengths, build_span
        ).cast(_SPANS_SCHEMA)
        secrets = F.filter(spans, lambda span: span["start"] < span["end"])
        return F.when(F.array_max(lengths) > 0, secrets).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern.regex), 0),
        lambda matches: let(
            F.transform(matches, get_secret_length),
            lambda lengths: locate_secrets(matches, lengths),
        ),
    )


def _prefix_sums(values: Column, n: Column) -> Column:
    """Compute prefix sums of `n` values by recursive doubling, in O(n log n) rather than O(n^2)."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(F.sequence(F.lit(0), F.floor(F.log2(n))), values, scan_step)


def _steps(token: Column) -> Column:
    """Return one transition index per character, encoding its previous and current state."""
    states = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(_ALPHABET), c))

    def encode_transitions(state_ids: Column) -> Column:
        return F.transform(
            state_ids,
            lambda state, i: F.coalesce(F.get(state_ids, i - 1), F.lit(0)) * _N_STATES
            + state,
        )

    return F.when(token != "", let(states, encode_transitions)).otherwise(
        F.array().cast("array<int>")
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return the smoothed probability of each transition, given its source state.

    Transitions to characters outside the alphabet get 1.0, so they do not affect the score.
    """
    state_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for transition, n in counts.items():
        src, dst = divmod(transition, _N_STATES)
        if dst:
            state_totals[src] += n
            class_totals[_CLASS_OF_STATE[src]] += n
            class_pair_counts[_CLASS_OF_STATE[src], _CLASS_OF_STATE[dst]] += n

    def estimate_probability(src: int, dst: int) -> float:
        if not dst:
            return 1.0
        src_class = _CLASS_OF_STATE[src]
        dst_class = _CLASS_OF_STATE[dst]
        class_prob = (
            (class_pair_counts[src_class, dst_class] + 1)
            / (class_totals[src_class] + len(_CLASSES))
            / len(dst_class)
        )
        char_prob = (counts[src * _N_STATES + dst] + class_prob) / (
            state_totals[src] + 1
        )
        return _CLASS_WEIGHT * class_prob + (1 - _CLASS_WEIGHT) * char_prob

    return [
        estimate_probability(*divmod(transition, _N_STATES))
        for transition in range(_N_STATES**2)
    ]
