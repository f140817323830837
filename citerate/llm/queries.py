"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citerate.llm.decontamination import find_contamination
from citerate.llm.language_id import LanguageTagger
from citerate.llm.license_rules import BASE_RULES, RULES
from citerate.llm.licenses import scan_licenses
from citerate.llm.lm_scoring import score_corpus
from citerate.llm.packing import split_into_pieces, assign_to_sequences
from citerate.llm.pivot_index import PivotIndex, quantize
from citerate.llm.quality import select_by_labels
from citerate.llm.sharding import assign_shards
from citerate.llm.simhash import group_near_duplicates
from citerate.llm.token_alignment import align_tokens, count_pairs, score_links
from citerate.llm.token_spans import TokenizerPair
from citerate.llm.tokens import read_tokenizer
from citerate.llm.toxicity import ToxicityModel
from citerate.llm.url_filters import ALLOW, BLOCK, apply_url_rules, create_rule_table
from citerate.llm.whitening import Whitening
from citerate.runtime import ensure_parallelism, ship_package, store

TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
N_SHARDS = 16
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table and ship the package so that executors can run the operators."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    return group_near_duplicates(_load_documents(spark, data_dir)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "component_size",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = split_into_pieces(
        _load_documents(spark, data_dir), read_tokenizer(TOKENIZER_FILE)
    )
    return assign_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and selection flag, targeting good documents."""
    labels = load_table(spark, data_dir, "labels")
    return select_by_labels(_load_documents(spark, data_dir), labels).verdicts()


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantised inner product for every 50th vector."""
    vectors = _load_quantized_vectors(spark, data_dir)
    return PivotIndex.build(vectors).search(
        vectors.filter("vec_id % 50 = 0"), 5, skip_own_id=True
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 16 shards of equal row count; return position, size and checksum."""
    text_bytes = F.nvl("text", F.lit("")).cast("binary")
    doc_stats = load_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(doc_stats, N_SHARDS).select(
        *doc_stats.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and a summary of all matches of the three base rules.

    ``labels`` is the union of both; ``licenses`` has only those that remain after suppression.
    """
    base_rule_ids = [RULES.index(rule) for rule in BASE_RULES]
    base_detections = F.filter(
        "detections", lambda detection: detection.rule.isin(base_rule_ids)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("bigint").alias("n_base"),
        F.array_min(base_detections["start"]).alias("first_word"),
        F.array_max(base_detections["start"]).alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(F.concat(base_detections["label"], "licenses")).alias("labels"),
        F.col("license_score").alias("score"),
        format_labels(F.col("licenses")).alias("licenses"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on an 80% split."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(1, 5)
    result = score_corpus(docs, ~held_out)
    return result.scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(result.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language switch count, training on a 75% split."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = LanguageTagger.fit(docs.filter(~held_out)).label(docs)
    n_switches = F.greatest(F.size("lang_spans") - 1, F.lit(0)).alias("n_switches")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_switches
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item within 10% edit distance, with match locations."""
    benchmark = load_table(spark, data_dir, "benchmark")
    contamination = find_contamination(_load_documents(spark, data_dir), benchmark)
    return contamination.select("doc_id", "contaminated", "matches")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and count offending sentences per document, training on 80% of the labels."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = ToxicityModel.fit(
        docs, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("offending").alias("n_offending"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = apply_url_rules(pages, create_rule_table(spark, URL_RULES))
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "n_rules")


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first four whitened components of each quantised vector, with fit metrics.

    ``deviation`` is the squared distance from the mean times ``n**2``, where ``n`` is the number
    of distinct vectors. It is an exact integer, or null on 64-bit overflow.
    """
    vectors = _load_quantized_vectors(spark, data_dir)
    model = Whitening.fit(vectors, n_components=4)
    n = F.lit(model.centre.n).cast("bigint")
    sums = F.lit(list(map(str, model.centre.sums))).try_cast("array<bigint>")

    def squared_deviation(value: Column, total: Column) -> Column:
        diff = F.try_subtract(F.try_multiply(n, F.nvl(value, F.lit(0))), total)
        return F.try_multiply(diff, diff)

    deviation = F.aggregate(
        F.zip_with("vector", sums, squared_deviation),
        F.lit(0).cast("bigint"),
        F.try_add,
    )
    return (
        model.apply(vectors)
        .withColumn("deviation", deviation)
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("axis", "whitened")
        )
        .select(
            "vec_id",
            (F.col("axis") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            F.lit(model.explained)[F.col("axis")].alias("explained"),
            F.lit(model.identity_error(model.fitted)).alias("identity_error"),
        )
    )


def tokenizer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align byte-level and SentencePiece tokens per document; score how typical the links are."""
    docs = _load_documents(spark, data_dir).selectExpr("bigint(doc_id)", "text")
    tokenizers = TokenizerPair.read(*ALIGNED_TOKENIZER_FILES)
    aligned = store(align_tokens(docs, tokenizers).drop("text"), "tokens")
    return score_links(aligned, count_pairs(aligned))


def _load_quantized_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vector = quantize(F.col("embedding"), 256).alias("vector")
    return load_table(spark, data_dir, "embeddings").select("vec_id", vector)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(load_table(spark, data_dir, "documents"))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold by CRC32; false for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
