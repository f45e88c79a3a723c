"""Corpus table paths, and the mixture and shard configuration for the training set built from those tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.mixing import Level, Mixture
from spendlens.llm.sharding import ShardTree
from spendlens.plans.shapes import nested_literal

# The corpus has no domain column, so sources are mapped to domains here. Unlisted sources default to "web".
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10", "src11"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.2, "news": 0.2, "forums": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.01

# 2 regions x 3 racks x 4 shards.
SHARD_TREE = ShardTree.regular(24)


def training_mixture() -> Mixture:
    """Build a mixture with a token budget of 90% of the corpus and at most two epochs per document.

    Within a language, sources are weighted by the square root of their size to downweight dominant sources.
    """
    source_to_domain = {
        source: domain
        for domain, sources in DOMAIN_SOURCES.items()
        for source in sources
    }
    domain = F.coalesce(
        F.try_element_at(
            nested_literal(source_to_domain, "map<string, string>"), "source"
        ),
        F.lit("web"),
    )
    levels = {
        "domain": Level(domain, DOMAIN_WEIGHTS),
        "lang": Level("lang", LANGUAGE_WEIGHTS, default=OTHER_LANGUAGE_WEIGHT),
        "source": Level("source", size_exponent=0.5),
    }
    return Mixture(levels, corpus_share=0.9, max_epochs=2)


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))
