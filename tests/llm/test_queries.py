"""Test the predefined queries and the pipeline on provided, edge-case and empty datasets."""

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpus import rows
from tillcast.llm import queries
from tillcast.sources.scratch import materialize

EXPECTED_SCHEMAS = {
    queries.pii_surrogates: "doc_id:bigint,text:string,n_entities:bigint",
    queries.kneser_ney_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
    "base_score:double,score:double",
    queries.likelihood_ratio_quality: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.crf_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.secret_spans: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
}
NATIVE_QUERIES = {
    queries.pii_surrogates,
    queries.likelihood_ratio_quality,
    queries.source_mix,
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
def test_returns_one_complete_row_per_input_row(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)
    assert result.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
    actual = rows(result)
    assert [row["doc_id"] for row in actual] == [
        row["doc_id"] for row in rows(queries.read(spark, data_dir))
    ]
    null_columns = {
        name
        for row in actual
        if row["doc_id"] is not None
        for name, value in row.items()
        if pd.isna(value)
    }
    assert null_columns <= {"text", "source"}
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
    assert query not in NATIVE_QUERIES or not any(
        node in plan for node in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus", "empty_corpus"])
def test_nearest_vectors_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
    )
    result = queries.nearest_vectors(spark, data_dir)
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert sorted(result.collect()) == sorted(
        connection.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    )


def test_models_meet_accuracy_thresholds_on_provided_corpus(spark, medium_dir):
    ground_truth = pd.read_parquet(f"{medium_dir}/documents.parquet").merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    language_results = (
        queries.crf_languages(spark, medium_dir)
        .where("held_out")
        .toPandas()
        .merge(ground_truth)
    )
    assert (language_results.lang_pred == language_results.lang).mean() > 0.97
    toxicity_by_label = (
        queries.toxicity_scores(spark, medium_dir)
        .where("held_out")
        .toPandas()
        .merge(ground_truth)
        .groupby("toxic")
    )
    assert (
        toxicity_by_label.predicted.mean()[0] < 0.02
        and toxicity_by_label.predicted.mean()[1] > 0.7
    )
    quality_results = (
        queries.likelihood_ratio_quality(spark, medium_dir)
        .where("NOT base_failed")
        .toPandas()
        .merge(ground_truth)
    )
    assert quality_results.groupby("quality").kept.mean().tolist() == pytest.approx(
        [0, 1], abs=0.05
    )


def test_stages_handle_edge_cases_and_preserve_columns(spark, odd_corpus):
    docs = queries.read(spark, odd_corpus)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == queries.read(spark, odd_corpus).dtypes
        docs = materialize(stage(spark, docs, odd_corpus))
        results[name] = docs.toPandas()
        assert (results[name].score == "extra").all()
    deduplicated, redacted, mixed = (
        results[name] for name in ("near_duplicates", "secrets", "mixing")
    )
    assert (
        deduplicated.text.is_unique
        and len(deduplicated) == len(redacted) == len(results["toxicity"]) - 5
    )
    assert redacted.text[redacted.doc_id == 9].item().endswith("password=[REDACTED]")
    assert (
        set(mixed.text) <= set(redacted.text) and mixed.text.value_counts().max() == 3
    )
    assert len(results["tokens"]) == len(mixed)


def test_pipeline_removes_toxic_and_duplicate_documents(
    spark, medium_dir, empty_corpus
):
    result = corpus_pipeline.run(spark, medium_dir).toPandas()
    docs, labels = (
        pd.read_parquet(f"{medium_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    assert docs.text[docs.doc_id.isin(result.doc_id)].is_unique
    assert (
        labels.toxic[labels.doc_id.isin(result.doc_id)].mean() < labels.toxic.mean() / 3
    )
    assert (result.n_tokens == result.token_ids.map(len)).all() and len(result) > len(
        docs
    ) / 2
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
