"""Queries that run each corpus operator on a full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    decontamination,
    language_id,
    line_dedup,
    packing,
    search,
    sharding,
    simhash,
    site_templates,
    training_order,
    url_filters,
)
from shelfcast.llm.documents import read_table, utf8
from shelfcast.llm.tokens import TokenFormat, tokenizer_file
from shelfcast.operators.ordered import number_rows
from shelfcast.sources.scratch import materialize, create_scratch_dir, scratch_scope

ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SHUFFLE_KEY = "epoch-0"
EMBEDDING_SCALE = 1024
QUERY_EVERY = 100
N_NEIGHBOURS = 10
N_SHARDS = 24
ROW_OVERHEAD_BYTES = 8


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the rule matching its URL or an alias."""
    rules = url_filters.build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    return url_filters.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and hash the matched item ids."""
    report = decontamination.contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def training_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents as shuffled 16-bit token shards and return the slot index."""
    token_format = TokenFormat(tokenizer_file(TOKENIZER), END_ID, width=2)
    docs = read_table(spark, data_dir, "documents")
    folder = folder or create_scratch_dir(spark)
    with scratch_scope(spark):
        sequences = training_order.concatenate(docs, token_format)
        return training_order.write_shards(sequences, folder, token_format, SHUFFLE_KEY)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    pieces = checksummed_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.drop("token_ids"))


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of 32-bit token ids and add each piece's CRC-32."""
    pieces = packing.tokenize_into_pieces(
        docs, TokenFormat(tokenizer_file(TOKENIZER), END_ID)
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding id."""
    vectors = search.quantize(
        read_table(spark, data_dir, "embeddings"), EMBEDDING_SCALE
    )
    return search.top_k(
        vectors.filter(F.col("id") % QUERY_EVERY == 0), vectors, N_NEIGHBOURS
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a hash of its remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_repeated_lines(docs, counts=True)
    digest = F.sha2(utf8("text"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 24 byte-balanced shards, split by language, source and size."""
    size = (F.length(utf8("text")).cast("long") + ROW_OVERHEAD_BYTES).alias("size")
    checksum = F.crc32(utf8("text")).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents")
    metadata = materialize(docs.select("doc_id", "lang", "source", size, checksum))
    tree = sharding.fit_shard_tree(
        metadata, ["lang", "source", "size"], "size", n_shards=N_SHARDS
    )
    assigned = tree.assign(metadata).drop("lang", "source")
    return number_rows(assigned, ["shard"], ["doc_id"], "nth").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("nth") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using a model trained with a 25% holdout."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language_id.train_model(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def extracted_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page by removing its site template."""
    articles = site_templates.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "template_blocks")
