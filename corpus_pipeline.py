"""From raw documents to training tokens, with the operators of ``ringledger.llm``.

    python corpus_pipeline.py DATA_FOLDER SHARD_FOLDER

Each stage consumes the previous stage's output, and its result is materialized as Parquet under
``spark.checkpoint.dir``. All stages except the last preserve their input columns, and every stage
accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from ringledger.llm import plans
from ringledger.llm.decontamination import drop_contaminated
from ringledger.llm.mixing import sample_mix, plan_mix
from ringledger.llm.near_duplicates import drop_near_duplicates
from ringledger.llm.quality import drop_low_quality
from ringledger.session import build_session
from ringledger.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a similarity threshold of 0.8, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram or an entire item with the benchmark."""
    return drop_contaminated(docs, plans.read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Null is treated as its own source."""
    mix_plan = plan_mix(plans.count_tokens(docs))
    packed_df = docs.select("doc_id", "source", struct("*").alias("document"))
    return sample_mix(packed_df, mix_plan).select("document.*")


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, as token shards, then read back and summarize each."""
    return plans.describe_shards(plans.write_training_tokens(docs, folder))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_shards", write_tokens),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, shard_folder: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and summarize the written tokens."""
    docs = plans.read_documents(spark, sf_dir)
    *transform_stages, (_, write_stage) = STAGES
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, shard_folder)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="a new folder for the token shards")
    args = parser.parse_args()
    summary_df = run_pipeline(build_session(), args.data, args.shards)
    doc_count, token_count = summary_df.agg(count("*"), F.sum("n_tokens")).first()
    print(f"{doc_count} documents, {token_count or 0} tokens")


if __name__ == "__main__":
    main()
