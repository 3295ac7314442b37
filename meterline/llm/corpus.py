"""Load the corpus tables from a data directory and define the default source mixture."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from meterline.llm.columns import lookup_constant
from meterline.llm.mixing import MixtureLevel, MixtureConfig
from meterline.sources.dataset import table_path
from meterline.sources.tables import read_table

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Sources that the default mixture treats as curated. All others belong to the "web" domain.
CURATED_SOURCES = {
    "articles": ("src12", "src13", "src14", "src15", "src16"),
    "books": ("src17", "src18", "src19"),
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its schema from ``TABLE_SCHEMAS``."""
    return read_table(
        spark, table_path(data_dir, name), StructType.fromDDL(TABLE_SCHEMAS[name])
    )


def default_mixture_config() -> MixtureConfig:
    """Return a mixture of 80% of corpus tokens, upweighting curated domains and rarer languages."""
    domain_by_source = {
        source: domain
        for domain, sources in CURATED_SOURCES.items()
        for source in sources
    }
    domain = coalesce(lookup_constant(col("source"), domain_by_source), lit("web"))
    levels = (
        MixtureLevel(domain, {"web": 50, "articles": 30, "books": 20}),
        MixtureLevel("lang", {"en": 40, "de": 20, "fr": 20, "es": 20}),
        MixtureLevel("source"),
    )
    return MixtureConfig(levels, corpus_share=0.8, max_epochs=2)
