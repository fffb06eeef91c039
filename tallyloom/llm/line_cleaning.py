"""Line-level quality filters, applied before document-level filtering.

Filtering lines first preserves an article that is surrounded by, say, a menu and a cookie notice.
A document-level filter alone would have to either keep that noise or drop the whole article.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, xxhash64
from xxhash import xxh3_64_intdigest

from tallyloom.llm.arrays import to_list_array, lengths_to_offsets
from tallyloom.llm.batches import (
    Columns,
    add_text_columns,
    sanitized_text,
    split_batches,
)
from tallyloom.llm.text_statistics import TextProfile, count_bytes, matches
from tallyloom.operators.skew import skew_join
from tallyloom.workspace import materialize

_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, n_navigation_lines bigint, n_boilerplate_lines bigint,
    n_punctuation_lines bigint, lost_share double, cleaned_text string
"""

# Sentence terminators in Latin, East Asian, Indic and Arabic scripts, plus closing quotes/brackets.
_SENTENCE_END = r"""[.!?…。！？।؟۔]["'”’»)\]]*"""
# Separators between menu or breadcrumb entries.
_MENU_SEPARATOR = r" [|>/»›·•] "


@dataclass(frozen=True)
class LineRules:
    """Thresholds and patterns for line and document filters. Patterns are case-insensitive RE2."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.5
    # Maximum word count of a short line, i.e. a notice or label rather than a paragraph.
    short_line_words: int = 20
    max_marks_per_word: float = 0.75
    max_words_per_menu_entry: int = 4
    # A short line found in at least this many distinct texts is boilerplate, in any language.
    min_recurrences: int = 10
    # Common English, German, French and Spanish phrases, for lines too rare to detect by frequency.
    navigation_labels: str = (
        "home|menu|search|log ?in|sign (in|up)|next|previous|back to top|read more|share"
        "|contact us|about us|skip to (main )?content"
        "|startseite|menü|suche|anmelden|weiter|zurück|nach oben|weiterlesen|teilen|kontakt"
        "|accueil|rechercher|connexion|suivant|précédent|haut de page|lire la suite|partager"
        "|inicio|menú|buscar|iniciar sesión|siguiente|anterior|volver arriba|leer más|compartir"
    )
    boilerplate_phrases: str = (
        "all rights reserved|©|copyright \\(c\\)|spdx-license-identifier|privacy policy"
        "|terms of (use|service)|cookie policy|uses? cookies|enable javascript|lorem ipsum"
        "|subscribe to our newsletter|click here"
        "|alle rechte vorbehalten|datenschutzerklärung|nutzungsbedingungen|verwende[nt] cookies"
        "|tous droits réservés|politique de confidentialité|mentions légales|utilise des cookies"
        "|todos los derechos reservados|política de privacidad|aviso legal|utiliza cookies"
    )


def find_recurring_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return the hash (``line``) of each short line found in at least ``min_recurrences`` texts.

    Matching ignores surrounding whitespace, ASCII case and numeric values. Duplicate texts are
    counted once.
    """
    line_counts = _extract_short_lines(docs, rules).distinct().groupBy("line").count()
    recurring = line_counts.filter(col("count") >= rules.min_recurrences)
    return materialize(recurring.select("line"), "lines")


def clean_lines(
    docs: DataFrame,
    rules: LineRules = LineRules(),
    recurring: DataFrame | None = None,
    max_broadcast_lines: int = 4_000_000,
) -> DataFrame:
    """Remove low-quality lines from each text and flag whether to keep the document.

    Each non-blank line is counted under the first rule it fails:

    - *navigation*: a menu of short, delimited entries, or a standalone label such as "Next";
    - *boilerplate*: a short line that recurs or contains a boilerplate phrase, or a duplicate of an
      earlier line;
    - *punctuation*: no sentence terminator, or too many symbols and exclamation marks per word.

    ``cleaned_text`` contains the remaining lines, including blank ones, and ``lost_share`` is the
    fraction of word characters removed. These metrics are computed before cleaning: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words covered by repeated
    trigrams). ``base_failed`` flags texts that are too short or too repetitive, and ``kept`` flags
    all other texts within ``max_lost_share``. A value exactly at its threshold passes.

    Null or empty texts get zero counts and an empty ``cleaned_text``, and are not kept. Long texts
    are processed in full. The output has one row per input row, and new columns overwrite existing
    columns of the same name. Empty input returns no rows.

    ``recurring`` is computed from ``docs`` by default. Up to ``max_broadcast_lines`` hashes are
    broadcast to avoid shuffling the texts. Above that limit, each text is joined with only the
    recurring hashes it contains, which gives the same result.
    """
    recurring = find_recurring_lines(docs, rules) if recurring is None else recurring
    if recurring.count() <= max_broadcast_lines:
        hashes = np.sort(recurring.toArrow()["line"].to_numpy())
        hashes_bc = docs.sparkSession.sparkContext.broadcast(hashes)
        return add_text_columns(
            docs, lambda texts: _clean_texts(rules, texts, hashes_bc.value), _SCHEMA
        )

    def clean_batch(texts: pa.Array, line_hashes: pa.Array) -> Columns:
        return _clean_texts(rules, texts, np.unique(line_hashes.flatten().to_numpy()))

    lines_by_text = (
        skew_join(_extract_short_lines(docs, rules), recurring, ["line"], "left_semi")
        .groupBy(col("text_hash").alias("recurring_in"))
        .agg(collect_set("line").alias("recurring_lines"))
    )
    joined = docs.join(
        lines_by_text,
        xxhash64(sanitized_text()) == lines_by_text["recurring_in"],
        "left",
    )
    cleaned = add_text_columns(
        joined, clean_batch, _SCHEMA, lines_by_text["recurring_lines"]
    )
    return cleaned.drop(lines_by_text["recurring_in"], lines_by_text["recurring_lines"])


def _extract_short_lines(docs: DataFrame, rules: LineRules) -> DataFrame:
    """Return one row per short line, with its hash (``line``) and its text's ``text_hash``."""
    short_line_pattern = (
        rf"^[ \t-\r]*(?:[^ \t-\r]+(?:[ \t-\r]+|$)){{1,{rules.short_line_words or 1}}}$"
    )

    def hash_short_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lines = pc.split_pattern(batch["text"], "\n")
            is_short = matches(lines.flatten(), short_line_pattern)
            text_hashes = batch["text_hash"].take(
                lines.value_parent_indices().filter(is_short)
            )
            line_hashes = _hash_lines(lines.flatten().filter(is_short))
            yield pa.record_batch({"text_hash": text_hashes, "line": line_hashes})

    texts = docs.select(sanitized_text()).withColumn("text_hash", xxhash64("text"))
    return texts.mapInArrow(hash_short_lines, "text_hash long, line long")


def _hash_lines(lines: pa.Array) -> np.ndarray:
    normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
    normalized = pc.replace_substring_regex(normalized, "[0-9]+", "0").cast(pa.binary())
    hashes = map(xxh3_64_intdigest, normalized.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(normalized)).view(np.int64)


def _clean_texts(rules: LineRules, texts: pa.Array, recurring: np.ndarray) -> Columns:
    profile = TextProfile(texts)
    has_words = profile.line_words > 0
    navigation = has_words & _is_navigation(profile, rules)
    boilerplate = has_words & ~navigation & _is_boilerplate(profile, rules, recurring)
    punctuation = (
        has_words & ~navigation & ~boilerplate & _is_badly_punctuated(profile, rules)
    )
    failed = navigation | boilerplate | punctuation

    word_chars = profile.over_lines(profile.line_chars)
    lost_share = profile.over_lines(profile.line_chars * failed) / np.maximum(
        word_chars, 1
    )
    n_repeat_words = profile.repeated_words(3)[-1]
    base_failed = (profile.n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * profile.n_words
    )
    valid_lines = to_list_array(
        profile.lines.filter(~failed), lengths_to_offsets(profile.over_lines(~failed))
    )
    return {
        "n_words": profile.n_words,
        "word_chars": word_chars,
        "n_symbols": profile.over_lines(profile.line_symbols),
        "n_dup_lines": profile.over_lines(profile.line_repeats),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
        "n_navigation_lines": profile.over_lines(navigation),
        "n_boilerplate_lines": profile.over_lines(boilerplate),
        "n_punctuation_lines": profile.over_lines(punctuation),
        "lost_share": lost_share,
        "cleaned_text": pc.binary_join(valid_lines, pa.scalar("\n", texts.type)),
    }


def _is_navigation(profile: TextProfile, rules: LineRules) -> np.ndarray:
    n_separators = pc.count_substring_regex(profile.lines, _MENU_SEPARATOR).to_numpy()
    n_entry_words = profile.line_words - n_separators
    is_menu = (n_separators >= 2) & (
        n_entry_words <= rules.max_words_per_menu_entry * (n_separators + 1)
    )
    return is_menu | matches(
        profile.lines, rf"(?i)^\PL*({rules.navigation_labels})\PL*$"
    )


def _is_boilerplate(
    profile: TextProfile, rules: LineRules, recurring: np.ndarray
) -> np.ndarray:
    is_notice = profile.line_words <= rules.short_line_words
    short_lines = profile.lines.filter(is_notice)
    hashes = _hash_lines(short_lines)
    is_recurring = np.searchsorted(recurring, hashes, "right") > np.searchsorted(
        recurring, hashes
    )
    is_notice[is_notice.copy()] = is_recurring | matches(
        short_lines, f"(?i){rules.boilerplate_phrases}"
    )
    return is_notice | profile.line_repeats


def _is_badly_punctuated(profile: TextProfile, rules: LineRules) -> np.ndarray:
    # Always allow one mark so that "Help!" still counts as a sentence.
    n_marks = profile.line_symbols + count_bytes(profile.lines, b"!") - 1
    has_sentence_end = matches(profile.lines, rf"{_SENTENCE_END}(\s|$)|[。！？]|:\s*$")
    return ~has_sentence_end | (n_marks > rules.max_marks_per_word * profile.line_words)
