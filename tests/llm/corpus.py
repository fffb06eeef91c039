"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    anchor bands blob block budget cluster component count draw epoch findings first group ids
    is_anchor kept key keys label lang_pred leaf length n_bytes n_shingles n_taken n_tokens n_words
    offset page part place pool position predicted range rank row rules score series shard spans
    start statistics tag term terms vector weight words
""".split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu ran ten vor shi ple"
) -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    tokens = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 4, 3, 1], k=n_words)
    return "".join(map("".join, zip(tokens, separators))).rstrip(" ,.\n") + "."


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``n_edits`` random words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(["zig", "zag", "zog"])
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÄÖÜ Straße İ ǅ K 日本語 😀\xa0no-break\u2003em\x85\x1c\x00 end",
    "a b c d e a b c d e a b c d e",
    "line\nline\n\n\n \n \nline\r\nline",
    "x" * 70_000,
    generate_text(0, 120_000),
]


def table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = [[row[i] for row in rows] for i in range(len(arrow_schema))]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema)).coalesce(3)


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return table(spark, list(texts.items()), "doc_id long, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add map-typed columns whose names collide with those that the operators use."""
    extra_columns = (
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    )
    return df.selectExpr(
        "*", *(f"map('{name}', 1) AS `{name}`" for name in extra_columns)
    )


def make_dirty_documents(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build documents with duplicate rows, null-text and null-ID copies, and conflicting columns."""
    rows = [
        row for n, text in texts.items() for row in [(n, text), (n, text), (n, None)]
    ]
    rows += [(None, text) for text in texts.values()]
    return add_conflicting_columns(table(spark, rows, "doc_id long, text string"))


SAMPLE_HTML = (
    '<!DOCTYPE html><title>Caf&eacute;</title><script>var a = "</p>";</script><!-- <p>ad -->'
    "<p>One <b>bo</b>ld\n word, 1 < 2<br><A title=\"x>y\" HREF='/a?b=1&amp;c=2'>Two</a>"
)


def http(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
