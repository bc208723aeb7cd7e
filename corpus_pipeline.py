"""From a raw corpus to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except
the last return their input columns unchanged. Every stage handles null and empty texts, null ids, duplicate
rows, extra columns and empty tables; see :mod:`morrowatt.llm` for the conventions.

No stage checks for toxic text or secrets. If needed, apply :mod:`morrowatt.llm.toxicity` and
:mod:`morrowatt.llm.secret_scan` to the documents first.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.llm import jobs
from morrowatt.llm.decontamination import Decontaminator
from morrowatt.llm.frames import WORD_PATTERN, store
from morrowatt.llm.jaccard_join import JaccardJoin
from morrowatt.llm.mixing import repeat_documents
from morrowatt.llm.quality_classifier import fit_quality_model
from morrowatt.llm.sharding import assign_shards, write_shards
from morrowatt.session import build_session
from morrowatt.workspace import release


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or a low quality score. The classifier trains on labelled data in ``sf_dir``."""
    training_docs = jobs.read_table(spark, sf_dir, "documents")
    labels = jobs.training_labels(spark, sf_dir, "quality")
    return docs.where(F.col("text").rlike(WORD_PATTERN)).where(
        fit_quality_model(training_docs, labels).score() >= jobs.MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates, and deduplicate identical rows."""
    return JaccardJoin().drop_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that quote or re-parameterise a benchmark item."""
    return Decontaminator().drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Each copy is a row with the same id."""
    return repeat_documents(docs, jobs.standard_rates(docs))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row. Copies of a document are spread throughout its shard."""
    return assign_shards(docs, jobs.N_SHARDS, spread_copies=True)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("shard_dir", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data_dir), args.shard_dir)


if __name__ == "__main__":
    main()
