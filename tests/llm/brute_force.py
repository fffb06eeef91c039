"""Brute-force reference implementations of the exact operators."""

import math
import re
import string
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations, groupby

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(items: list, width: int) -> list[tuple]:
    """Return all sliding windows of ``width`` items. A shorter, non-empty list is one window."""
    starts = range(max(len(items) - width + 1, 1) if items else 0)
    return [tuple(items[start : start + width]) for start in starts]


def compute_text_counts(text: str | None) -> tuple:
    """Return text quality counts, followed by whether the text fails the baseline filter.

    The counts are words, word characters, symbols, duplicate lines and words in repeated trigrams.
    """
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeats = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeats),
        len(tokens) < 50 or 100 * len(repeats) > 50 * len(tokens),
    )


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    findings = [
        ("assign", *m.span())
        for m in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(m[2]) >= 6
    ]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    findings += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(findings, key=lambda finding: finding[1])


def near_duplicates(texts: dict, threshold_percent: int = 75) -> list[tuple]:
    sets = {
        doc: set(windows(words(ascii_lower(text)), 5)) for doc, text in texts.items()
    }
    postings = defaultdict(list)
    for doc, shingles in sets.items():
        for shingle in shingles:
            postings[shingle].append(doc)
    overlaps = Counter(
        pair for docs in postings.values() for pair in combinations(docs, 2)
    )
    clusters = {doc: {doc} for doc in texts}
    for (a, b), overlap in overlaps.items():
        if (
            100 * overlap >= threshold_percent * (len(sets[a]) + len(sets[b]) - overlap)
            and b not in clusters[a]
        ):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return [
        (d, len(sets[d]), min(clusters[d]), d == min(clusters[d]))
        for d in sorted(texts)
    ]


def without_repeats(texts: dict, width: int) -> list[tuple]:
    """Remove duplicate substrings; return (ID, byte length, removed spans, remaining bytes) rows."""
    encoded = {doc: (text or "").encode() for doc, text in sorted(texts.items())}
    hashes = {
        doc: [hash(data[i : i + width]) for i in range(len(data) - width + 1)]
        for doc, data in encoded.items()
    }
    counts = Counter(
        window_hash for doc_hashes in hashes.values() for window_hash in doc_hashes
    )
    results = []
    for doc, data in encoded.items():
        removal_mask = bytearray(len(data))
        for i, window_hash in enumerate(hashes[doc]):
            if counts[window_hash] > 1:
                removal_mask[i : i + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc, len(data), spans, remaining))
    return results


def terms(text: str | None) -> list[str]:
    runs = groupby(ascii_lower(text), lambda char: char.isalnum() or not char.isascii())
    return ["".join(run) for is_word, run in runs if is_word]


def compute_contamination(
    texts: dict, items: list[tuple], width: int = 10
) -> list[tuple]:
    """Return each document's ID, word count, matched word count and matching benchmark item IDs."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in windows(terms(text), width):
            items_by_ngram[ngram].add(item_id)
    lengths = set(map(len, items_by_ngram))
    results = []
    for doc, text in sorted(texts.items()):
        tokens = terms(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for i in range(len(tokens) - length + 1):
                if (ngram := tuple(tokens[i : i + length])) in items_by_ngram:
                    hit_positions.update(range(i, i + length))
                    item_ids |= items_by_ngram[ngram]
        results.append(
            (doc, len(tokens), len(hit_positions), sorted(map(str, item_ids - {None})))
        )
    return results


def find_phrase_spans(
    tokens: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int]]:
    spans = []
    for start in (i for i, token in enumerate(tokens) if token == phrase[0]):
        ends = range(
            start + len(phrase), min(start + len(phrase) + slop, len(tokens)) + 1
        )
        spans += [
            (start, end) for end in ends if _is_subsequence(phrase, tokens[start:end])
        ][:1]
    return spans


def _is_subsequence(subsequence: list, sequence: list) -> bool:
    remaining = iter(sequence)
    return all(item in remaining for item in subsequence)


def rankings(texts: dict, queries: dict, k: int) -> list[tuple]:
    """Return the top ``k`` BM25 results per query as (query, rank, document, score) rows."""
    term_freqs = {
        doc: Counter(terms(text)) for doc, text in texts.items() if terms(text)
    }
    doc_freqs = Counter(term for freqs in term_freqs.values() for term in freqs)
    n_docs = len(term_freqs)
    n_tokens = sum(freqs.total() for freqs in term_freqs.values())
    length_norms = {
        doc: 75 + 25 * freqs.total() * n_docs // n_tokens
        for doc, freqs in term_freqs.items()
    }

    def score_term(term: str, doc: int) -> int:
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        tf = term_freqs[doc][term]
        return idf * (10**9 * tf // (1000 * tf + 12 * length_norms[doc]))

    results = []
    for query, text in sorted(queries.items()):
        query_terms = Counter(terms(text)).items()
        scores = {
            d: sum(n * score_term(t, d) for t, n in query_terms if t in term_freqs[d])
            for d in term_freqs
        }
        top_docs = sorted(
            (doc for doc in scores if scores[doc]), key=lambda d: (-scores[d], d)
        )[:k]
        results += [
            (query, rank, doc, scores[doc]) for rank, doc in enumerate(top_docs, 1)
        ]
    return results


def hard_negatives(rows: list[tuple], anchor_step: int) -> list[tuple]:
    """Mine hard negative triplets from (ID, embedding, label) rows by scoring every pair."""
    valid_rows = {
        key: ([math.floor(256 * x) for x in vector], label)
        for key, vector, label in rows
        if None not in (key, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor in (key for key in valid_rows if key % anchor_step == 0):
        anchor_vector, label = valid_rows[anchor]
        scores = {
            key: sum(map(int.__mul__, anchor_vector, vector))
            for key, (vector, _) in valid_rows.items()
        }
        ranked = sorted(
            valid_rows.keys() - {anchor}, key=lambda key: (-scores[key], key)
        )
        negatives = [key for key in ranked if valid_rows[key][1] != label]
        for positive in [key for key in ranked if valid_rows[key][1] == label][:5]:
            pos_score = scores[positive]
            hard_ids = [
                key
                for key in negatives
                if 50 * pos_score <= 100 * scores[key] <= 95 * pos_score
            ][:3]
            triplets += [
                (anchor, positive, n, k, pos_score, scores[k])
                for n, k in enumerate(hard_ids, 1)
            ]
    return sorted(triplets)


def budgets(
    capacities: dict[tuple, int], weight_fn, available: Fraction, depth: int = 0
) -> dict:
    """Return each leaf's exact budget share, weighted by ``weight_fn(depth, name)``.

    Uses water-filling: nodes are capped at capacity and the excess is redistributed to siblings.
    """
    if depth == len(next(iter(capacities))):
        return dict.fromkeys(capacities, available)
    subtrees = defaultdict(dict)
    for leaf, capacity in capacities.items():
        subtrees[leaf[depth]][leaf] = capacity
    caps = {name: sum(leaves.values()) for name, leaves in subtrees.items()}
    shares, active = {}, set(subtrees)
    while active:
        rate = Fraction(available) / sum(weight_fn(depth, name) for name in active)
        shares |= {
            name: min(caps[name], rate * weight_fn(depth, name)) for name in active
        }
        if not (saturated := {name for name in active if shares[name] == caps[name]}):
            break
        available, active = (
            available - sum(map(caps.get, saturated)),
            active - saturated,
        )
    allocations = (
        budgets(subtrees[name], weight_fn, shares[name], depth + 1) for name in subtrees
    )
    return {
        leaf: share for allocation in allocations for leaf, share in allocation.items()
    }


def ngrams(text: str | None) -> list[str]:
    letters = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text or ""
    )
    normalized = re.sub(" +", " ", f" {''.join(letters)} ")
    return [
        normalized[i : i + n] for n in (2, 3, 4) for i in range(len(normalized) - n + 1)
    ]


def find_typical_ngrams(labelled_texts: list[tuple]) -> dict[str, set]:
    """Return each language's n-grams whose relative frequency is at least half that of any other."""
    counts = defaultdict(Counter)
    for language, text in labelled_texts:
        counts[language].update(ngrams(text))
    totals = {
        language: ngram_counts.total() for language, ngram_counts in counts.items()
    }

    def is_typical(ngram: str, language: str) -> bool:
        frequencies = {other: counts[other][ngram] / totals[other] for other in counts}
        return frequencies[language] >= max(frequencies.values()) / 2

    return {
        lang: {ngram for ngram in counts[lang] if is_typical(ngram, lang)}
        for lang in counts
    }


def cleaned_lines(texts: dict, rules) -> list[tuple]:
    """Return each document's ID, whether it is kept, and its text after line filtering."""

    def normalize(line: str) -> str:
        return re.sub("[0-9]+", "0", ascii_lower(line).strip(" \t\n\v\f\r"))

    def should_drop(line: str, previous_lines: list[str]) -> bool:
        n_words = len(words(line))
        n_separators = len(re.findall(" [|>/»›·•] ", line))
        label = re.sub(r"^[\W\d_]+|[\W\d_]+$", "", line.lower())
        is_boilerplate = re.search(rules.boilerplate_phrases, line.lower())
        return bool(
            (n_separators >= 2 and n_words - n_separators <= 4 * (n_separators + 1))
            or re.fullmatch(rules.navigation_labels, label)
            or (
                n_words <= 20
                and (
                    is_boilerplate
                    or doc_freqs[normalize(line)] >= rules.min_recurrences
                )
            )
            or line in previous_lines
            or not re.search(r"""[.!?]["')]*(\s|$)|:\s*$""", line, re.ASCII)
            or len(re.findall("[#*$%&|<>!]", line)) - 1 > 0.75 * n_words
        )

    distinct_texts = {text or "" for text in texts.values()}
    doc_freqs = Counter(
        line
        for text in distinct_texts
        for line in set(map(normalize, text.split("\n")))
    )
    results = []
    for doc, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        valid_lines = (
            x
            for n, x in enumerate(lines)
            if not (words(x) and should_drop(x, lines[:n]))
        )
        cleaned = "\n".join(valid_lines)
        has_enough_text = 2 * len("".join(words(cleaned))) >= len("".join(words(text)))
        results.append(
            (doc, has_enough_text and not compute_text_counts(text)[-1], cleaned)
        )
    return results


def compute_text_statistics(text: str) -> dict[str, float]:
    tokens = words(text)
    n_bytes = max(len(text.encode()), 1)
    lines = [line for line in text.split("\n") if words(line)]
    duplicate_lines = [line for n, line in enumerate(lines) if line in lines[:n]]
    n_words, n_lines, n_chars = (
        max(len(seq), 1) for seq in (tokens, lines, "".join(tokens))
    )

    def compute_repetition_ratio(width: int) -> float:
        word_ngrams = list(zip(*(tokens[offset:] for offset in range(width))))
        counts = Counter(word_ngrams)
        starts = (i for i, ngram in enumerate(word_ngrams) if counts[ngram] > 1)
        return (
            len({start + offset for start in starts for offset in range(width)})
            / n_words
        )

    def count_chars(characters: str) -> int:
        return sum(map(text.count, characters))

    return {
        "symbols_per_word": count_chars("#*$%&|<>") / n_words,
        "repeated_triples": compute_repetition_ratio(3),
        "repeated_pairs": compute_repetition_ratio(2),
        "repeated_words": compute_repetition_ratio(1),
        "repeated_lines": len(duplicate_lines) / n_lines,
        "repeated_chars": len("".join(words(" ".join(duplicate_lines)))) / n_chars,
        "capitals": count_chars(string.ascii_uppercase) / n_bytes,
        "digits": count_chars(string.digits) / n_bytes,
        "punctuation": count_chars(string.punctuation) / n_bytes,
        "stops_per_word": count_chars(".") / n_words,
        "commas_per_word": count_chars(",;:") / n_words,
        "exclamations_per_word": count_chars("!?") / n_words,
        "words_with_a_letter": sum(any(map(str.isalpha, token)) for token in tokens)
        / n_words,
        "short_words": sum(len(token) <= 3 for token in tokens) / n_words,
        "long_words": sum(len(token) >= 20 for token in tokens) / n_words,
        "finished_lines": sum(words(line)[-1][-1] in ".!?。" for line in lines)
        / n_lines,
        "short_lines": sum(len(words(line)) <= 5 for line in lines) / n_lines,
        "log_word_length": math.log(n_chars / n_words),
        "log_line_length": math.log(n_words / n_lines),
        "log_words": math.log1p(len(tokens)),
    }
