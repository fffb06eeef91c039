"""Language identification with one Bloom filter of character n-grams per language.

The filters share their hash functions and are stored bit-sliced: each slot holds one bit per
language. The AND of an n-gram's slots is therefore the bitmask of all languages that contain it, so
a single lookup covers every language.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tallyloom.llm.arrays import (
    lengths_to_offsets,
    decode_code_points,
    get_parent_indices,
    find_run_offsets,
    splitmix64,
    segment_sums,
    get_string_buffers,
    slice_by_weight,
)
from tallyloom.llm.batches import (
    Columns,
    add_text_columns,
    broadcast_model,
    sanitized_text,
    split_batches,
)
from tallyloom.llm.text_statistics import matches
from tallyloom.operators.skew import join_group_totals
from tallyloom.workspace import materialize, drop_scratch_tables

UNDETERMINED = "und"

_SPACE = ord(" ")
_NGRAMS_AT_ONCE = 1 << 19
_NUM_HASHES = 3
# With three hash functions, the fullest filter has a false positive rate of about 1 in 30.
_SLOTS_PER_NGRAM = 8
_MIN_SLOTS = 1024
# Number of bits in a Spark bitmap.
_BITMAP_SLOTS = 1 << 15
_MAX_SHARES_PER_BATCH = 1 << 21
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters, with languages ordered from most to least common.

    ``planes[p, slot]`` holds the bits of languages ``8p`` to ``8p + 7``.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray
    orders: tuple[int, ...]
    alphabet: np.ndarray

    def hit_shares(self, texts: pa.Array) -> np.ndarray:
        """Return the n-gram hit rate per text and language, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros((len(texts), 1))
        for ngrams, text_indices in _iter_ngram_hashes(
            texts, self.orders, self.alphabet
        ):
            slots = _compute_slots(ngrams, self.planes.shape[1])
            totals[:, 0] += np.bincount(text_indices, minlength=len(texts))
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane[slot] for slot in slots])
                mask_counts = np.bincount(
                    text_indices * 256 + masks, minlength=256 * len(texts)
                )
                hits[:, plane_idx] += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )
        fp_rates = self.false_positive_rates
        return np.clip(
            (hit_rates - fp_rates) / np.where(fp_rates < 1, 1 - fp_rates, 1), 0, 1
        )


def fit_language_filters(
    docs: DataFrame,
    orders: tuple[int, ...] = (2, 3, 4),
    min_frequency_ratio: float = 0.5,
    max_bytes: int = 64 << 20,
) -> LanguageBloomFilters:
    """Build the filters from all texts with a non-null ``lang``, with no minimum count.

    An n-gram is added to a language's filter if its relative frequency there is at least
    ``min_frequency_ratio`` times its highest in any language, which excludes quotations and
    mislabeled texts. Executors set the bits and merge them with OR, so only the finished filters
    are collected. They use at most ``max_bytes``, or 128 bytes per language if that is larger. If
    the corpus has too many n-grams for that budget, none are dropped: the false positive rate rises
    instead, and is measured and corrected for.

    Texts are never truncated, and null texts have no n-grams. Duplicate rows are all counted, and
    other columns are not read. Empty input returns filters with no languages.
    """
    alphabet = _build_normalization_table()
    broadcast_alphabet = docs.sparkSession.sparkContext.broadcast(alphabet)
    ngram_counts = materialize(
        docs.filter("lang IS NOT NULL")
        .select("lang", sanitized_text())
        .mapInArrow(
            partial(_count_ngrams, orders, broadcast_alphabet),
            "lang string, ngram long, n long",
        )
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n")),
        "ngrams",
    )
    selected_ngrams = materialize(
        join_group_totals(ngram_counts, ["lang"], "ngram", F.sum("n").alias("total"))
        .withColumn("best", expr("max(n / total) OVER (PARTITION BY ngram)"))
        .filter(expr("n / total") >= col("best") * min_frequency_ratio),
        "ngrams",
    )
    lang_stats = (
        selected_ngrams.groupBy("lang", "total")
        .count()
        .orderBy(desc("total"), "lang")
        .collect()
    )
    lang_to_idx = {row.lang: i for i, row in enumerate(lang_stats)}
    num_planes = -(-len(lang_stats) // 8)
    target_slots = (
        max((row["count"] for row in lang_stats), default=0) * _SLOTS_PER_NGRAM
    )
    slot_budget = max_bytes // max(num_planes, 1) // 2
    num_slots = max(1 << min(target_slots, slot_budget).bit_length(), _MIN_SLOTS)

    planes = np.zeros((num_planes, num_slots), np.uint8)
    set_bit_counts = np.zeros(len(lang_stats))
    for language, bucket, bitmap in _build_bitmaps(
        selected_ngrams, num_slots
    ).collect():
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
        lang_idx = lang_to_idx[language]
        start = bucket * _BITMAP_SLOTS
        planes[lang_idx // 8, start : start + len(bits)] |= bits << lang_idx % 8
        set_bit_counts[lang_idx] += np.count_nonzero(bits)
    drop_scratch_tables(ngram_counts, selected_ngrams)
    fp_rates = (set_bit_counts / num_slots) ** _NUM_HASHES
    return LanguageBloomFilters(tuple(lang_to_idx), planes, fp_rates, orders, alphabet)


def identify_languages(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add ``lang_pred``, the language with the highest n-gram hit rate, and that rate as ``score``.

    Ties go to the language with more training text. Texts that are null or contain no letters get
    ``und`` and a score of 0, as do all texts if the filters have no languages. Texts are never
    truncated. Each input row produces one output row, and existing columns with the same names are
    overwritten. Empty input returns no rows.
    """
    broadcast_filters = broadcast_model(docs.sparkSession, filters)
    return add_text_columns(
        docs,
        partial(_predict_languages, broadcast_filters),
        "lang_pred string, score double",
    )


def _build_bitmaps(ngrams: DataFrame, num_slots: int) -> DataFrame:
    """Build each language's filter as bucketed bitmaps. Slots must match ``_compute_slots``."""
    base = f"(ngram & {num_slots - 1})"
    stride = "(shiftrightunsigned(ngram, 32) | 1)"
    slots = ", ".join(
        f"({base} + {probe} * {stride}) % {num_slots}" for probe in range(_NUM_HASHES)
    )
    bitmap = f"bitmap_construct_agg(slot % {_BITMAP_SLOTS})"
    return (
        ngrams.selectExpr("lang", f"explode(array({slots})) AS slot")
        .groupBy("lang", expr(f"slot DIV {_BITMAP_SLOTS}"))
        .agg(expr(f"substring({bitmap}, 1, {num_slots // 8})"))
    )


def _predict_languages(shared: Broadcast, texts: pa.Array) -> Columns:
    filters: LanguageBloomFilters = shared.value
    labels = pa.array([*filters.languages, UNDETERMINED])
    best_indices = np.empty(len(texts), np.int64)
    scores = np.empty(len(texts))
    for chunk in slice_by_weight(
        np.full(len(texts), len(labels)), _MAX_SHARES_PER_BATCH
    ):
        hit_rates = np.pad(filters.hit_shares(texts[chunk]), ((0, 0), (0, 1)))
        best_indices[chunk], scores[chunk] = hit_rates.argmax(axis=1), hit_rates.max(
            axis=1
        )
    has_letter = matches(texts, r"\pL")
    return {
        "lang_pred": labels.take(np.where(has_letter, best_indices, len(labels) - 1)),
        "score": scores * has_letter,
    }


def _count_ngrams(
    orders: tuple[int, ...], alphabet: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for chunk in split_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                for ngrams, _ in _iter_ngram_hashes(
                    chunk["text"], orders, alphabet.value
                ):
                    ngrams = np.sort(ngrams).view(np.int64)
                    run_offsets = find_run_offsets(ngrams)
                    columns = [
                        pa.repeat(language, len(run_offsets) - 1),
                        ngrams[run_offsets[:-1]],
                        np.diff(run_offsets),
                    ]
                    yield pa.record_batch(columns, ["lang", "ngram", "n"])


def _iter_ngram_hashes(
    texts: pa.Array, orders: tuple[int, ...], alphabet: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and their text indices in bounded chunks, one order at a time."""
    chars, offsets = _normalize_texts(texts, alphabet)
    for start in range(0, len(chars), _NGRAMS_AT_ONCE):
        chunk = chars[start : start + _NGRAMS_AT_ONCE + max(orders) - 1].astype(
            np.uint64
        )
        text_indices = get_parent_indices(np.clip(offsets - start, 0, len(chunk)))
        ngrams = np.zeros(len(chunk) + 1, np.uint64)
        for shift in range(max(orders)):
            ngrams = splitmix64(ngrams[:-1] + chunk[shift:])
            if shift + 1 in orders:
                is_valid = text_indices[: len(ngrams)] == text_indices[shift:]
                is_valid[_NGRAMS_AT_ONCE:] = False
                yield ngrams[is_valid], text_indices[shift:][is_valid]


def _normalize_texts(
    texts: pa.Array, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Normalize each text to lowercase words with one space before, between and after them."""
    data, offsets = get_string_buffers(texts)
    code_points, byte_offsets = decode_code_points(data)
    offsets = np.searchsorted(byte_offsets, offsets)
    chars = np.insert(alphabet[code_points], np.repeat(offsets, 2)[1:-1], _SPACE)
    offsets += 2 * np.arange(len(offsets))
    keep_mask = chars != _SPACE
    keep_mask[1:] |= chars[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    return chars[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))


def _compute_slots(ngrams: np.ndarray, num_slots: int) -> list[np.ndarray]:
    base = ngrams.view(np.int64)
    stride = (ngrams >> np.uint64(32)).view(np.int64) | 1
    return [(base + probe * stride) & (num_slots - 1) for probe in range(_NUM_HASHES)]


@cache
def _build_normalization_table() -> np.ndarray:
    """Map letters and combining marks to lowercase, and all other code points to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for char in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(char)[0] in "LM":
            table[ord(char)] = ord(char.lower()[0])
    return table
