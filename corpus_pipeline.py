"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the input columns. Each stage documents how it handles nulls, empty texts and
duplicate rows. Extra columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tillcast.llm import bpe, queries, secret_scan, simhash, toxicity
from tillcast.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on confirmed toxic examples. Null text is treated as empty."""
    model = queries.build_toxicity_model(docs, queries.read(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, the one with the lowest id. Texts with no words form a single group."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE, queries.MAX_DISTANCE)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` in the affected rows. Other rows are unchanged."""
    return secret_scan.redact_secrets(
        docs, queries.learn_corpus_formats(docs), length="n_chars"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights. Null counts as a source."""
    return queries.plan_weighted_mix(docs).mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the ``decoded`` text. Null text yields no tokens."""
    encoded = bpe.encode_and_decode(docs, queries.load_word_vocabulary())
    return encoded.drop("text").withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = queries.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
