"""Convert raw documents to token IDs: filter, strip boilerplate, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. See the operators' docstrings for how nulls, duplicate
rows and other edge cases are handled. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from meterline.llm import corpus
from meterline.llm.frames import materialize, unique_column_name
from meterline.llm.jaccard_join import drop_near_duplicates
from meterline.llm.line_dedup import drop_common_lines
from meterline.llm.mixing import mix_sources
from meterline.llm.quality_rules import filter_quality
from meterline.llm.tokenization import encode, load_model
from meterline.session import build_session
from meterline.sources.tables import write_table
from meterline.workspace import working_tables


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``."""
    stripped = drop_common_lines(docs, min_documents=10, with_counts=False)
    return stripped.withColumn("n_chars", length("text").cast("long"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the default mixture weights. Upsampled copies keep their ID."""
    epoch_col = unique_column_name(docs, "epoch")
    return mix_sources(docs, corpus.default_mixture_config(), epoch_col).drop(epoch_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs, verifying that they round-trip."""
    return encode(docs, load_model(), verify=True).drop("text")


PIPELINE_STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", keep_one_per_group),
    ("mix_sources", mix),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing intermediates as Parquet.

    Each intermediate table is deleted once the next is written, so at most two exist at a time.
    """
    *intermediate_stages, (_, last_stage) = PIPELINE_STAGES
    docs = corpus.load(spark, sf_dir, "documents")
    previous = None
    for _, stage in intermediate_stages:
        with working_tables() as keep:
            result = keep(materialize(stage(spark, docs, sf_dir)))
        if previous:
            previous.release()
        docs, previous = result.frame, result
    return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="where to store the token ids")
    arguments = parser.parse_args()
    write_table(
        run(build_session("corpus-pipeline"), arguments.data_dir), arguments.target
    )
