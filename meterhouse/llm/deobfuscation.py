"""Text deobfuscation with a noisy-channel model.

Tokens such as "1d10t", "i d i o t" and "idiooot" are modelled as words corrupted by homoglyph
substitution, spacing and repetition. Each character may have several interpretations, which form a
lattice of candidate decodings. The Viterbi algorithm finds the decoding that minimizes the channel
cost plus the cost under a character language model trained on the corpus.
"""

import math
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, regexp_extract_all, split

from meterhouse.llm.columns import sanitize_text
from meterhouse.llm.kernels import with_kernel_columns

# Maps each digit or symbol to the letters it may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "|": "il",
    "$": "s",
    "@": "a",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}
SEPARATOR_CHARS = "_.-*~"
OPENING_PUNCTUATION = "\"'“‘«¿¡["
CLOSING_PUNCTUATION = ".,;:!?\"'”’»)]…"

# Channel model: the cost of each character interpretation, as a negative log probability.
HOMOGLYPH_COST = 2.0
SEPARATOR_COST = 0.5
FIRST_REPEAT_COST = 5.0
ELONGATION_COST = 0.5
KEPT_ELONGATION_COST = 4.0
WORD_BREAK_COST = 3.0
STRAY_SYMBOL_COST = 7.0

WORD_BREAK = " "
MAX_CACHE_BYTES = 50_000_000
# Longer than any real word. Tokens above this limit are decoded in chunks to bound lattice size.
MAX_TOKEN_CHARS = 128

_SMOOTHING = 5.0
_UNSEEN_LETTER_PROB = 1e-4
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1+")
_SPACED_TOKEN_PATTERN = re.compile(r"\s\S(?: \S){2,}(?![^\W_])")


@dataclass
class CharacterModel:
    """Character n-gram language model over words padded with a space on each side.

    Counts are aggregated into hash buckets, so the model size is independent of the corpus and no
    n-gram has to be pruned.
    """

    order: int
    counts: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 5,
        num_buckets: int = 1 << 22,
        text_col: str = "text",
    ) -> "CharacterModel":
        """Fit on all documents by counting words first, then the n-grams of each distinct word."""
        if order < 2:
            raise ValueError("the model needs at least one character of context")
        words = split(sanitize_text(text_col), r"[^\p{L}\p{M}]+")
        word_counts = docs.select(explode(words).alias("word")).groupBy("word").count()
        padded = word_counts.filter("word != ''").selectExpr(
            "' ' || lower(word) || ' ' AS word", "count"
        )
        # The n-grams at a position are the prefixes of the longest one, including the empty prefix.
        longest_ngram = explode(
            regexp_extract_all("word", lit(f"(?=(.{{2,{order}}}))."))
        )
        ngrams = (
            padded.select("count", longest_ngram.alias("longest"))
            .groupBy("longest")
            .agg(F.sum("count").alias("count"))
            .selectExpr("*", "explode(sequence(0, length(longest))) AS size")
        )
        bucket = expr(
            f"cast(crc32(cast(left(longest, size) AS binary)) % {num_buckets} AS int) AS slot"
        )
        totals = (
            ngrams.groupBy(bucket)
            .agg(F.sum("count").cast("float").alias("total"))
            .toArrow()
        )
        counts = np.zeros(num_buckets, np.float32)
        counts[totals["slot"].to_numpy()] = totals["total"].to_numpy()
        return cls(order, counts)

    def __reduce__(self) -> tuple:
        return type(self), (self.order, self.counts)

    def count(self, ngram: str) -> float:
        """Return the n-gram's count, which hash collisions may inflate."""
        return self.counts.item(zlib.crc32(ngram.encode()) % len(self.counts))

    def cost(self, ngram: str) -> float:
        """Return the negative log probability of the last character given the preceding ones.

        Each longer context is smoothed towards the estimate of the shorter one.
        """
        probability = _UNSEEN_LETTER_PROB
        for start in reversed(range(len(ngram))):
            context_count = self.count(ngram[start:-1])
            ngram_count = min(self.count(ngram[start:]), context_count)
            probability = (ngram_count + _SMOOTHING * probability) / (
                context_count + _SMOOTHING
            )
        return -math.log(probability)

    @cached_property
    def decoder(self) -> "Decoder":
        """The decoder, cached for the lifetime of this model instance."""
        return Decoder(self)


def iter_lattice_arcs(token: str, pos: int) -> Iterator[tuple[str, float]]:
    """Yield the (output, cost) arcs at ``pos``. The output is a letter, a word break or empty."""
    character = token[pos]
    is_repeat = token[pos - 1 : pos] == character
    is_elongated = is_repeat and character in (
        token[pos - 2 : pos - 1],
        token[pos + 1 : pos + 2],
    )
    if character.isalpha():
        is_third_or_later = is_repeat and token[pos - 2 : pos - 1] == character
        yield character, KEPT_ELONGATION_COST if is_third_or_later else 0.0
        if is_repeat or (
            pos > 1
            and token[pos - 1] in SEPARATOR_CHARS
            and token[pos - 2] == character
        ):
            yield "", ELONGATION_COST if is_elongated else FIRST_REPEAT_COST
        return
    if is_repeat or character in SEPARATOR_CHARS:
        yield "", ELONGATION_COST if is_repeat else SEPARATOR_COST
    if not is_elongated:
        yield from (
            (letter, HOMOGLYPH_COST) for letter in HOMOGLYPHS.get(character, "")
        )
    if not is_repeat:
        is_stray_symbol = character in HOMOGLYPHS and character not in "!(*"
        is_symbol_run = token[pos : pos + 3] == character * 3
        yield WORD_BREAK, (
            STRAY_SYMBOL_COST
            if is_stray_symbol and not is_symbol_run
            else WORD_BREAK_COST
        )


class _TokenCache(dict):
    """Bounded per-token result cache. Eviction is LIFO, since frequent tokens appear early."""

    def __init__(self, compute: Callable[[str], str]) -> None:
        super().__init__()
        self._compute = compute
        self._size = 0

    def __missing__(self, token: str) -> str:
        result = self._compute(token)
        if self._size > MAX_CACHE_BYTES:
            while self._size > MAX_CACHE_BYTES * 3 // 4:
                self._size -= self._size_of(self.popitem()[0])
        self[token] = result
        self._size += self._size_of(token)
        return result

    @staticmethod
    def _size_of(token: str) -> int:
        return 140 + 3 * len(token)


class Decoder:
    """Decodes obfuscated text into its most probable words."""

    def __init__(self, model: CharacterModel) -> None:
        self._memory = model.order - 1
        self._cost = lru_cache(1 << 17)(model.cost)
        self._words = _TokenCache(self._restore_token)
        self._endings = _TokenCache(self._decode_after_context)

    def _advance(self, context: str, emitted: str) -> tuple[str, float]:
        """Return the next context and the language model cost of appending ``emitted``."""
        if not emitted or emitted == context == WORD_BREAK:
            return context, 0.0
        ngram = context + emitted
        return (
            WORD_BREAK if emitted == WORD_BREAK else ngram[-self._memory :]
        ), self._cost(ngram)

    def viterbi(self, token: str, context: str = WORD_BREAK) -> tuple[str, float]:
        """Return the lowest-cost decoding of a token that follows ``context``, and its cost."""
        paths: dict[str, tuple[float, tuple]] = {context: (0.0, ())}
        lattice = (list(iter_lattice_arcs(token, pos)) for pos in range(len(token)))
        for arcs in chain(lattice, [[(WORD_BREAK, 0.0)]]):
            next_paths: dict[str, tuple[float, tuple]] = {}
            for state, (cost, backpointer) in paths.items():
                for emitted, channel_cost in arcs:
                    next_state, model_cost = self._advance(state, emitted)
                    total_cost = cost + channel_cost + model_cost
                    if (
                        next_state not in next_paths
                        or total_cost < next_paths[next_state][0]
                    ):
                        next_paths[next_state] = total_cost, (emitted, backpointer)
            paths = next_paths
        cost, backpointer = paths[WORD_BREAK]
        reversed_chars = []
        while backpointer:
            emitted, backpointer = backpointer
            reversed_chars.append(emitted)
        return "".join(reversed(reversed_chars)), cost

    def _decode_after_context(self, key: str) -> str:
        context, token = key.split("\n")
        return self.viterbi(token, context)[0]

    def _has_odd_repeat(self, word: str) -> bool:
        """Check for a run of three or more letters, or a double that the model finds unlikely."""
        return any(
            len(match[0]) > 2
            or self._cost((WORD_BREAK + word[: match.end()])[-self._memory - 1 :])
            > FIRST_REPEAT_COST
            for match in _REPEATED_CHAR_PATTERN.finditer(word)
        )

    def _restore_token(self, token: str) -> str:
        if len(token) > MAX_TOKEN_CHARS:
            starts = range(0, len(token), MAX_TOKEN_CHARS)
            return self._restore_all(
                token[start : start + MAX_TOKEN_CHARS] for start in starts
            )
        stripped = token.lstrip(OPENING_PUNCTUATION).rstrip(CLOSING_PUNCTUATION)
        if stripped.isalpha() and not (
            _REPEATED_CHAR_PATTERN.search(stripped) and self._has_odd_repeat(stripped)
        ):
            return stripped
        if not any(map(str.isalpha, stripped)):
            return ""
        # Leading letters are unambiguous, so tokens with the same ending share a cached decoding.
        prefix_len = 0
        while (
            stripped[prefix_len : prefix_len + 2].isalpha()
            and stripped[prefix_len] != stripped[prefix_len + 1]
        ):
            prefix_len += 1
        context = (WORD_BREAK + stripped[:prefix_len])[-self._memory :]
        return WORD_BREAK.join(
            (
                stripped[:prefix_len]
                + self._endings[f"{context}\n{stripped[prefix_len:]}"]
            ).split()
        )

    def _restore_all(self, tokens: Iterable[str]) -> str:
        return WORD_BREAK.join(filter(None, map(self._words.__getitem__, tokens)))

    def restore(self, text: str) -> str:
        """Return the deobfuscated words, lowercased and separated by single spaces."""
        joined = _SPACED_TOKEN_PATTERN.sub(
            lambda match: " " + match[0][1:].replace(" ", "_"), " " + text.lower()
        )
        return self._restore_all(joined.split())


def restore_text(
    docs: DataFrame,
    model: CharacterModel,
    text_col: str = "text",
    restored_col: str = "restored",
) -> DataFrame:
    """Add ``restored_col`` with the output of `Decoder.restore`. Does not shuffle.

    Three or more consecutive single characters are treated as one spaced-out token. Tokens with no
    letters are dropped, and null or empty text produces an empty string.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def restore_batch(texts: pa.Array) -> list:
        return [list(map(broadcast_model.value.decoder.restore, texts.to_pylist()))]

    return with_kernel_columns(
        docs, [sanitize_text(text_col)], f"`{restored_col}` string", restore_batch
    )
