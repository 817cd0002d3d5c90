"""Tests for the named queries and the pipeline on sample, synthetic and empty tables."""

import html
import math
import random
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfcast.llm import queries, queries_sql
from tests.llm.corpora import sort_rows, generate_text, collect_sorted_rows

TABLES = ("documents", "pages", "embeddings", "benchmark")
TEXT, NUMBER = pa.string(), pa.int64()
DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": NUMBER, "text": TEXT, "lang": TEXT, "source": TEXT, "n_chars": NUMBER}
)
EXPECTED_SCHEMAS = {
    queries.near_duplicate_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.benchmark_contamination: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint",
    queries.training_shards: "slot:bigint,shard:bigint,byte_offset:bigint,sequence_id:bigint",
    queries.packed_sequences: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint",
    queries.nearest_vectors: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.deduplicated_lines: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    queries.balanced_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int",
    queries.predicted_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.extracted_articles: "page_id:bigint,url:string,text:string,n_chars:bigint",
    corpus_pipeline.run: "doc_id:bigint,piece:int,start:bigint,length:bigint,token_ids:binary",
}


def sample(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "nearest_vectors", "deduplicated_lines"]
)
def test_query_matches_reference_sql(spark, larger_dir, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.register(table, sample(larger_dir, table))
        expected = conn.sql(getattr(queries_sql, name.upper())).fetchall()
    assert collect_sorted_rows(getattr(queries, name)(spark, larger_dir)) == sort_rows(
        expected
    )


def test_empty_tables_return_empty_results_with_expected_schemas(
    spark, sample_dir, inputs
):
    for name in TABLES:
        pq.write_table(sample(sample_dir, name).slice(0, 0), inputs / f"{name}.parquet")

    def run_query(query):
        result_df = query(spark, str(inputs))
        return result_df.collect(), result_df.schema.simpleString()

    with ThreadPoolExecutor(4) as pool:
        for (rows, schema), expected_columns in zip(
            pool.map(run_query, EXPECTED_SCHEMAS), EXPECTED_SCHEMAS.values()
        ):
            assert rows == [] and schema.startswith(f"struct<{expected_columns}")


def test_predicts_languages_of_held_out_documents(spark, larger_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in sample(larger_dir, "documents").to_pylist()
    }
    held_out = (
        queries.predicted_languages(spark, larger_dir).where("held_out").collect()
    )
    assert {row.doc_id for row in held_out} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )


def test_extracts_exact_article_text_from_sample_pages(spark, larger_dir):
    expected = []
    for page in sample(larger_dir, "pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        expected.append((page["page_id"], "\n".join(filter(None, blocks))))
    articles_df = queries.extracted_articles(spark, larger_dir)
    assert collect_sorted_rows(articles_df, "page_id", "text") == sort_rows(expected)


def test_sample_packing_is_near_optimal_and_shards_are_balanced(spark, larger_dir):
    packed_pdf = queries.packed_sequences(spark, larger_dir).toPandas()
    assert (
        packed_pdf.sequence_id.nunique()
        <= math.ceil(packed_pdf.length.sum() / 4096) + 1
    )

    sharded_pdf = queries.balanced_shards(spark, larger_dir).toPandas()
    shards = sharded_pdf.groupby("shard")
    assert list(shards.groups) == list(range(24))
    assert (
        shards["size"].sum() - sharded_pdf["size"].sum() / 24
    ).abs().max() <= sharded_pdf["size"].max()
    assert all(sorted(rows.slot) == list(range(len(rows))) for _, rows in shards)


def test_pipeline_applies_each_stage_and_reuses_outputs_on_rerun(spark, inputs, output):
    rng = random.Random(10)
    benchmark_text = generate_text(rng, 15)
    long_text = generate_text(rng, 3000)
    clean_texts = [generate_text(rng, 50) for _ in range(12)]
    texts = dict(enumerate(f"Accept all cookies\n{text}" for text in clean_texts))
    texts |= {20: None, 21: "12 34", 22: long_text, 23: f"{long_text} more"}
    texts[24] = f"{clean_texts[0][:90]} {benchmark_text}"
    rows = [
        {
            "doc_id": n,
            "text": text,
            "lang": "en" if n else None,
            "source": None,
            "n_chars": None,
        }
        for n, text in [*texts.items(), (1, texts[1])]
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), inputs / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        inputs / "benchmark.parquet",
    )

    packed_df = corpus_pipeline.run(spark, str(inputs), output)

    stage_dfs = [
        spark.read.parquet(f"{output}/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES
    ]
    language_filtered, line_deduped, doc_deduped, decontaminated = (
        sorted(collect_sorted_rows(stage_df, "doc_id", "text", "n_chars"))
        for stage_df in stage_dfs[:-1]
    )
    assert all(
        stage_df.columns == DOCUMENTS_SCHEMA.names for stage_df in stage_dfs[:-1]
    )
    assert [row[0] for row in language_filtered] == [0, 1, *range(1, 12), 22, 23, 24]
    assert line_deduped[0] == (0, clean_texts[0], len(clean_texts[0])) and len(
        line_deduped
    ) == len(language_filtered)
    assert [row[0] for row in doc_deduped] == [*range(12), 22, 24]
    assert [row[0] for row in decontaminated] == [*range(12), 22]
    assert {row.doc_id for row in packed_df.collect()} == {*range(12), 22}
    assert (
        corpus_pipeline.run(spark, str(inputs), output).inputFiles()
        == packed_df.inputFiles()
    )
