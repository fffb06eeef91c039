"""Incremental secret scanning across all file versions, deduplicated by content hash.

Each text is a *blob*, keyed by its SHA-256. A ledger records the rule versions applied to each blob
and their findings. A run scans only the (blob, rule) pairs missing from the ledger, so copies,
renamed files and unchanged history cost one hash, and changing a rule reruns only that rule. The
ledger stores offsets, never the secrets themselves. Only built-in Spark functions are used.
"""

import hashlib
import operator
import uuid
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tallyloom.operators.bloom import bloom_prefilter, split_by_bloom_filter
from tallyloom.operators.skew import skew_join
from tallyloom.storage import Location
from tallyloom.workspace import materialize, drop_scratch_tables

LEDGER_SCHEMA = """
    blob binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>
"""

_CHUNK_CHARS = 256


@dataclass(frozen=True)
class SecretRule:
    """A detection rule based on a Java regex, which must not match the empty string.

    A match is reported if its capture ``group`` has at least ``min_chars`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """Version derived from a hash of the rule, so it never needs to be bumped manually."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Base rules plus PEM private keys, JSON web tokens, prefixed service tokens and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?s:.*?)(?:-----END [A-Z ]{0,31}-----|\z)",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{10,}+\.eyJ[\w-]{10,}+\.[\w-]{10,}"),
    SecretRule(
        "service_token", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}"
    ),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{6,}+@"),
)


@dataclass(frozen=True)
class BlobLedger:
    """Append-only Parquet log of scan results. Rows are independent, so interruptions are safe."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        paths = [self.path] if Location(spark, self.path).exists() else []
        return spark.read.schema(LEDGER_SCHEMA).parquet(*paths)

    def update(
        self, versions: DataFrame, keys: Sequence[str], rules: Sequence[SecretRule]
    ) -> int:
        """Scan the (blob, rule) pairs missing from the ledger and return their count."""
        blobs = versions.select(_content_hash(), xxhash64(*keys).alias("place"), "text")
        applied_rules = (
            self.read(versions.sparkSession)
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        rule_versions = array(*(lit(rule.version) for rule in rules))
        blob_status = materialize(
            blobs.groupBy("blob")
            .agg(F.min("place").alias("place"), count("*").alias("holders"))
            .join(applied_rules, "blob", "left")
            .withColumn("rules", array_except(rule_versions, coalesce("seen", array())))
            .selectExpr(
                "blob", "place", "rules", "holders > 1 OR seen IS NOT NULL AS is_known"
            ),
            "census",
        )
        pending_count = blob_status.agg(F.sum(size("rules"))).first()[0] or 0
        if pending_count:
            findings = concat(*(_scan_if_pending(rule) for rule in rules))
            to_scan = _select_texts_to_scan(
                blobs, blob_status, array_distinct(rule_versions)
            )
            entries = to_scan.select(
                "blob", "rules", findings.alias("findings")
            ).distinct()
            entries = materialize(entries, "entries")
            entries.write.mode("append").parquet(self.path)
            drop_scratch_tables(entries)
        drop_scratch_tables(blob_status)
        return pending_count


def scan_secrets(
    versions: DataFrame,
    ledger: BlobLedger,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    output: str = "findings",
) -> DataFrame:
    """Update the ledger and add a column with the findings in each row's ``text``.

    ``keys`` are the columns that identify a version, such as a path and a revision. Each finding
    has the ``kind``, ``start`` and ``end`` of a full match, as zero-based code point offsets with
    an exclusive end. Matches of one rule are leftmost and non-overlapping, but matches of different
    rules may overlap. Findings are sorted by start offset, with ties broken by rule order.

    Null and empty texts have no findings, and long texts are never truncated. Each input row
    produces one output row, even if its keys are null or duplicated. An existing ``output`` column
    is replaced. Empty input produces no rows.
    """
    ledger.update(versions, keys, rules)
    rank = array_position(array(*(lit(rule.version) for rule in rules)), col("rule"))
    kind = element_at(
        array(*(lit(rule.kind) for rule in rules)), col("rank").cast("int")
    )
    blob_findings = materialize(
        ledger.read(versions.sparkSession)
        .select("blob", inline("findings"))
        .withColumn("rank", rank)
        .filter("rank > 0")
        .groupBy("blob")
        .agg(
            collect_set(struct("start", "rank", "end", kind.alias("kind"))).alias(
                "found"
            )
        ),
        "leaks",
    )
    sorted_findings = expr(
        "transform(array_sort(found), f -> struct(f.kind, f.start, f.end))"
    )
    rows = versions.drop(output).select(_content_hash(), struct("*").alias("row"))
    candidates, clean = split_by_bloom_filter(
        rows, blob_findings, "blob", blob_findings.count()
    )
    return (
        skew_join(candidates, blob_findings, ["blob"], "left")
        .unionByName(clean, allowMissingColumns=True)
        .select("row.*", coalesce(sorted_findings, array()).alias(output))
    )


def redact_documents(docs: DataFrame, ledger: BlobLedger) -> DataFrame:
    """Mask secrets in ``text`` and update ``n_chars`` if present, keeping all rows and columns."""
    findings_col = f"findings_{uuid.uuid4().hex}"
    scanned = scan_secrets(docs, ledger, output=findings_col)
    masked = scanned.withColumn("text", redact(col("text"), col(findings_col)))
    if "n_chars" in docs.columns:
        n_chars = when(size(findings_col) > 0, length("text")).otherwise(col("n_chars"))
        masked = masked.withColumn("n_chars", n_chars)
    return masked.drop(findings_col)


def redact(text: Column, findings: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each finding, or group of overlapping findings, with ``mask``.

    Spark locates a character offset by scanning from the start of the string. The text is split
    into chunks first so that a long text is not rescanned for every finding.
    """

    def apply_masks(chunks: Column, max_ends: Column) -> Column:
        def build_segment(finding: Column, index: Column) -> Column:
            start, end = max_ends[index], finding["start"]
            return when(
                start <= end, concat(_slice_chunked_text(chunks, start, end), lit(mask))
            )

        tail = _slice_chunked_text(
            chunks, element_at(max_ends, -1), size(chunks) * _CHUNK_CHARS
        )
        return concat(array_join(transform(findings, build_segment), ""), tail)

    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    max_ends = _prefix_scan(array_prepend(findings["end"], 0), greatest)
    redacted = _let(
        chunks, lambda chunks: _let(max_ends, lambda ends: apply_masks(chunks, ends))
    )
    return when(size(findings) > 0, redacted).otherwise(text)


def _slice_chunked_text(chunks: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)`` of a chunked text. Requires ``start <= end``."""
    first, last = (floor(offset / _CHUNK_CHARS).cast("int") for offset in (start, end))
    joined = array_join(transform(sequence(first, last), lambda i: get(chunks, i)), "")
    return joined.substr(start % _CHUNK_CHARS + 1, end - start)


def _content_hash() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("blob")


def _select_texts_to_scan(
    blobs: DataFrame, blob_status: DataFrame, all_rules: Column
) -> DataFrame:
    """Select the ``text`` of each blob with pending ``rules``, shuffling as little as possible.

    A blob is *known* if it is in the ledger or occurs in multiple rows. Other blobs are scanned
    with all rules and are not shuffled. A known blob is read from one representative row, and its
    duplicates are filtered out before the join.
    """
    known = blob_status.filter("is_known")
    pending = blob_status.filter("size(rules) > 0").drop("is_known")
    maybe_known, new = split_by_bloom_filter(blobs, known, "blob", known.count())
    candidates = bloom_prefilter(maybe_known, pending, "place", pending.count())
    return candidates.join(pending, ["blob", "place"]).unionByName(
        new.withColumn("rules", all_rules)
    )


def _scan_if_pending(rule: SecretRule) -> Column:
    """Return the rule's findings, or an empty array if the rule is not pending for the row.

    Spark does not return match offsets, so they are derived from the gaps between matches.
    """

    def extract_matches(group: int) -> Column:
        return regexp_extract_all("text", lit(rule.pattern), group)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split("text", rule.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(_prefix_scan(lengths, operator.add), matches, build_span)
        values = extract_matches(rule.group) if rule.group else matches
        return when(
            size(matches) > 0, array_compact(zip_with(spans, values, null_if_short))
        )

    def build_span(end: Column, match: Column) -> Column:
        start = end - length(match)
        return struct(
            lit(rule.version).alias("rule"), start.alias("start"), end.alias("end")
        )

    def null_if_short(finding: Column, value: Column) -> Column:
        return when(length(value) >= rule.min_chars, finding)

    findings = when(
        array_contains("rules", rule.version), _let(extract_matches(0), locate_matches)
    )
    return coalesce(findings, array())


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of a non-empty array by recursive doubling.

    Appending one element at a time would take quadratic time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return aggregate(
        sequence(lit(0), log2(size(values)).cast("int")), values, scan_step
    )
