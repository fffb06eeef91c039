"""Default training data mix used by the built-in queries and the corpus pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.llm.mixing import MixLevel, Recipe, lookup_value, mix_sources
from tallyloom.llm.token_counts import CompiledTokenizer, count_tokens

# Tokenizer used to measure the token budgets.
TOKENIZER_FILE = "byte_bpe_50k.json"

# Sources in each curated domain. Unlisted sources default to the "web" domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
    "science": ("src10", "src11"),
}

TRAINING_MIX = Recipe(
    levels=(
        MixLevel("domain", {"web": 0.5, "books": 0.2, "news": 0.2, "science": 0.1}),
        MixLevel(
            "lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, other_weight=0.02
        ),
        MixLevel("source"),
    ),
    corpus_share=1.0,
    max_epochs=2,
)


def sample_training_mix(
    docs: DataFrame, tokenizer: CompiledTokenizer, recipe: Recipe = TRAINING_MIX
) -> DataFrame:
    """Sample documents with ``mix_sources`` and add one column per recipe level."""
    domains = {
        source: domain
        for domain, sources in DOMAIN_SOURCES.items()
        for source in sources
    }
    docs = docs.withColumn("domain", lookup_value(col("source"), domains, "web"))
    samples = mix_sources(count_tokens(docs, tokenizer), recipe)
    level_cols = (
        col("leaf")[i].alias(level.column) for i, level in enumerate(recipe.levels)
    )
    return samples.select(
        "doc_id", *level_cols, "epoch", "n_tokens", "n_taken", "position"
    )
