"""Queries that run each corpus operator on the full tables in a directory, with equivalent SQL where possible.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    avg,
    col,
    concat_ws,
    crc32,
    greatest,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tillcast.llm import (
    bpe,
    kneser_ney,
    language_id,
    mixing,
    quality,
    secret_scan,
    simhash,
    surrogates,
    top_k,
    toxicity,
)

SECRET_CONFIG_KEY = "spark.tillcast.surrogates.secret"
DEMO_SECRET = "for trials only"
SHINGLE, MAX_DISTANCE = 3, 2
TOXICITY_THRESHOLD = 0.7
WEIGHT_CYCLE = (1, 2, 3)


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values.

    Set ``spark.tillcast.surrogates.secret`` for real data: anyone can recompute surrogates under the default key.
    """
    docs = read(spark, data_dir).select("doc_id", "text")
    return surrogates.replace_entities(
        docs, spark.conf.get(SECRET_CONFIG_KEY, DEMO_SECRET)
    ).select(
        "doc_id",
        "text",
        "n_entities",
        array_join("entity_kinds", ",").alias("entity_kinds"),
    )


def kneser_ney_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on six of seven folds."""
    docs = read(spark, data_dir).select(
        "doc_id", "text", held_out(7, 2).alias("held_out")
    )
    model = kneser_ney.train_language_model(docs.filter("NOT held_out"), order=3)
    return kneser_ney.score_perplexity(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def likelihood_ratio_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics and filter decisions, using documents with ``quality = 1`` as the trusted set."""
    docs = read(spark, data_dir).select("doc_id", "text")
    model = quality.fit_likelihood_ratio(
        docs, read(spark, data_dir, "labels").filter("quality = 1")
    )
    return quality.evaluate_quality(docs, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def load_word_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary with end-of-word markers from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = load_word_vocabulary()
    encoded = bpe.encode(
        read(spark, data_dir).select("doc_id", "text"), vocabulary
    ).drop("text")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir), SHINGLE, MAX_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def crf_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language switch count with a CRF trained on two of three folds."""
    docs = read(spark, data_dir).withColumn("held_out", held_out(3, 1))
    model = language_id.train_language_crf(docs.filter("NOT held_out"))
    predictions = language_id.identify_languages(
        docs.select("doc_id", "held_out", "text"), model
    )
    num_switches = greatest(size("spans") - 1, lit(0)).cast("long")
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", num_switches.alias("n_switches")
    )


def plan_weighted_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix with round-robin source weights of 1, 2, 3 and at most three epochs per source."""
    stats = mixing.compute_corpus_stats(docs)
    return mixing.plan_mix(
        stats, mixing.cyclic_weights(stats, WEIGHT_CYCLE), budgets=[1.0], max_epochs=3
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count, along with the size and target of its source."""
    report = plan_weighted_mix(read(spark, data_dir)).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def learn_corpus_formats(docs: DataFrame) -> secret_scan.SecretFormats:
    """Learn secret formats from the credentials that the built-in rules detect in the corpus."""
    return secret_scan.learn_formats(secret_scan.extract_rule_credentials(docs), docs)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the built-in rule matches.

    A span covers a rule's full match, so an assignment span starts at the variable name.
    """
    docs = read(spark, data_dir).select("doc_id", "text")
    kind_order = lit([*secret_scan.RULES, secret_scan.LEARNED_KIND])

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sortable_struct(span: Column) -> Column:
        label = concat_ws(":", span["kind"], span["match_start"], span["end"])
        return struct(
            span["match_start"],
            array_position(kind_order, span["kind"]),
            label.alias("label"),
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            sort_array(transform(spans, to_sortable_struct))["label"], ","
        )

    return secret_scan.find_secrets(docs, learn_corpus_formats(docs)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ],
        sha2(format_spans(filter_by_kind(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def build_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model on the training split. Negative labels are used only to estimate the class prior."""
    is_training = ~held_out(3, 1)
    labels = labels.filter(is_training)
    prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    return toxicity.train_toxicity(
        docs.filter(is_training), labels.filter("toxic = 1"), prior
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read(spark, data_dir).select("doc_id", "text")
    scored = toxicity.score_toxicity(
        docs, build_toxicity_model(docs, read(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out(3, 1).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th vector, after quantizing to steps of 1/256."""
    vector = top_k.quantize(col("embedding"), 256)
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return top_k.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) AS asked
    JOIN vectors AS found ON found.vec_id <> asked.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
