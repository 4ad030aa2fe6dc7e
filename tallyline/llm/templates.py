"""Canonicalise numbers, names and units to typed placeholders, and hash sliding token windows."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tallyline.llm.buffers import mix64, lengths_to_offsets, run_starts

PLAIN, NUMBER, NAME, UNIT = range(4)

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency and a few others. Each also matches with an "s" suffix.
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches ft foot feet yd yard mi mile acre hectare
    mg g kg milligram gram kilogram ton tonne oz ounce lb pound
    ml l milliliter liter millilitre litre cup pint quart gallon
    ms sec second min minute h hr hour day week month year
    cent dollar euro peso yen rupee usd eur gbp
    percent degree mph kph watt volt joule calorie kb mb gb
""".split()

# Common sentence-initial words, which are not treated as names even when capitalised.
SENTENCE_STARTERS = """
    a an the this that these those each every all some there i you it we they their
    what which who when where why how if then and but or so as at by for from in of on to with after
    before is are was were do does did can find calculate compute solve suppose given let
""".split()

# Pronouns vary with the name they refer to, so they all map to the same token.
PRONOUNS = "he she him his her hers himself herself".split()

_GAP, _LETTER, _DIGIT, _IDEOGRAPH, _UNSEEN = range(5)
_HASH_BASE = 0x9E3779B97F4A7C15
_PLACEHOLDER_HASHES = mix64(np.arange(4, dtype=np.uint64))


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened tokens of a batch of texts, each with a row index, case-insensitive hash and kind.

    In a template, a multi-word name or number is merged into one token. `written` holds the number
    of original tokens preceding each token, followed by the total.
    """

    row: np.ndarray
    value: np.ndarray
    kind: np.ndarray
    offsets: np.ndarray
    written: np.ndarray
    is_template: bool


class Canonicaliser:
    """Tokenizes texts into runs of letters, numbers such as 1,250.5, and single ideographs.

    Characters between tokens are ignored. A number is a digit sequence or a number word, a unit is
    a unit word directly after a number, and a name is any other capitalised word except common
    sentence starters and pronouns.
    """

    def __init__(self):
        self._class = np.full(0x110000, _UNSEEN, np.uint8)
        self._capital = np.zeros(0x110000, bool)
        self._folded = np.zeros(0x110000, np.uint64)
        self._powers = self._inverse_powers = np.zeros(0, np.uint64)
        kind_by_word = {
            **{unit + suffix: UNIT for unit in UNIT_WORDS for suffix in ("", "s")},
            **dict.fromkeys(NUMBER_WORDS, NUMBER),
            **dict.fromkeys([*SENTENCE_STARTERS, *PRONOUNS], PLAIN),
        }
        self._listed = pd.Index(self._split(" ".join(kind_by_word))[2])
        self._listed_kind = np.array(list(kind_by_word.values()), np.uint8)

    def read(self, texts: list[str | None]) -> tuple[TokenizedTexts, TokenizedTexts]:
        """Tokenize `texts` and return their literal (all tokens `PLAIN`) and template forms."""
        texts = [text or "" for text in texts]
        starts, first_chars, hashes, is_adjacent = self._split("\n".join(texts))
        offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        row_idx = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))

        kind = self._capital[first_chars] * np.uint8(NAME)
        kind[self._class[first_chars] == _DIGIT] = NUMBER
        vocab_idx = self._listed.get_indexer(hashes)
        match_idx = np.flatnonzero(vocab_idx >= 0)
        match_kind = self._listed_kind[vocab_idx[match_idx]]
        kind[match_idx[match_kind != UNIT]] = match_kind[match_kind != UNIT]
        unit_idx = match_idx[
            (match_kind == UNIT) & (match_idx > offsets[row_idx[match_idx]])
        ]
        kind[unit_idx[kind[unit_idx - 1] == NUMBER]] = UNIT
        hashes[vocab_idx >= len(self._listed) - len(PRONOUNS)] = self._listed[-1]

        literal_tokens = TokenizedTexts(
            row_idx,
            hashes,
            np.zeros_like(kind),
            offsets,
            np.arange(len(row_idx) + 1),
            False,
        )
        is_continuation = (
            is_adjacent & ((kind == NAME) | (kind == NUMBER)) & ~run_starts(kind)
        )
        first_idx = np.flatnonzero(~is_continuation)
        merged = row_idx[first_idx], np.add.reduceat(hashes, first_idx), kind[first_idx]
        bounds = np.searchsorted(first_idx, offsets), np.append(first_idx, len(row_idx))
        return literal_tokens, TokenizedTexts(*merged, *bounds, True)

    def windows(
        self, tokens: TokenizedTexts, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rolling hash of each window of `width` tokens and a mask of valid windows.

        A template window is valid only if it has a placeholder and at least as many plain tokens
        as placeholders; otherwise any list of names would match any other.
        """
        n_windows = max(len(tokens.row) - width + 1, 0)
        token_hashes = tokens.value
        is_valid = tokens.row[:n_windows] == tokens.row[width - 1 :]
        if tokens.is_template:
            is_placeholder = tokens.kind != PLAIN
            token_hashes = np.where(
                is_placeholder, _PLACEHOLDER_HASHES[tokens.kind], token_hashes
            )
            n_placeholders = sum(
                is_placeholder[shift : shift + n_windows].astype(np.int16)
                for shift in range(width)
            )
            is_valid &= (n_placeholders > 0) & (2 * n_placeholders <= width)
        prefix_sums = np.zeros(len(token_hashes) + 1, np.uint64)
        np.cumsum(token_hashes * self._powers[: len(token_hashes)], out=prefix_sums[1:])
        return (prefix_sums[width:] - prefix_sums[:n_windows]) * self._inverse_powers[
            :n_windows
        ], is_valid

    def _split(self, text: str) -> tuple[np.ndarray, ...]:
        """Return each token's offset, first code point, hash and adjacency flag.

        A token is adjacent if a single space or hyphen separates it from the previous token.
        """
        codepoints = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        classes = self._class.take(codepoints)
        if (is_unseen := classes == _UNSEEN).any():
            self._classify(np.unique(codepoints[is_unseen]).tolist())
            classes = self._class.take(codepoints)
        folded = self._folded.take(codepoints)
        between_digits = (
            np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
        )
        separator_idx = between_digits[
            np.isin(codepoints[between_digits], (ord("."), ord(",")))
        ]
        classes[separator_idx], folded[separator_idx] = (
            _DIGIT,
            codepoints[separator_idx],
        )

        is_boundary = (classes[1:] != classes[:-1]) | (classes[1:] == _IDEOGRAPH)
        starts = np.flatnonzero(is_boundary & (classes[1:] != _GAP)) + 1
        if len(self._powers) < len(codepoints):
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(len(codepoints) * 5 // 4, base, np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
            )
        folded *= self._powers[: len(codepoints)]
        hashes = mix64(np.add.reduceat(folded, starts) * self._inverse_powers[starts])
        prev_chars = codepoints[starts - 1]
        is_adjacent = ((prev_chars == ord(" ")) | (prev_chars == ord("-"))) & (
            classes[starts - 2] != _GAP
        )
        return starts - 1, codepoints[starts], hashes, is_adjacent

    def _classify(self, codepoints: list[int]) -> None:
        for codepoint in codepoints:
            character = chr(codepoint)
            if character.isdecimal():
                self._class[codepoint] = _DIGIT
            elif unicodedata.category(character)[0] in "LM":
                is_wide = unicodedata.east_asian_width(character) == "W"
                self._class[codepoint] = _IDEOGRAPH if is_wide else _LETTER
            else:
                self._class[codepoint] = _GAP
                continue
            self._capital[codepoint] = character.isupper()
            self._folded[codepoint] = ord(character.lower()[0])
