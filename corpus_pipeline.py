"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder that also contains the
``labels`` and ``benchmark`` tables. The first four stages only filter documents, leaving retained
rows and any extra columns unchanged. All stages process texts of any length without truncation
and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citerate.llm.decontamination import drop_contaminated
from citerate.llm.packing import pack_documents
from citerate.llm.quality import select_by_labels
from citerate.llm.queries import TOKENIZER_FILE, load_table
from citerate.llm.simhash import drop_near_duplicates
from citerate.llm.tokens import read_tokenizer
from citerate.llm.toxicity import ToxicityModel
from citerate.runtime import ensure_parallelism, scratch_folder, ship_package
from citerate.sources.stored import StoredTable


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled as high quality.

    Null and blank texts are dropped, and duplicate rows are kept or dropped together. If there
    are no labels, all other documents are kept.
    """
    labels = load_table(spark, sf_dir, "labels")
    docs = ensure_parallelism(docs)
    return select_by_labels(docs, labels).apply(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose probability of containing a toxic sentence is 0.5 or higher.

    Null and empty texts are kept. If there are no toxic labels, all documents are kept.
    """
    return ToxicityModel.fit(docs, load_table(spark, sf_dir, "labels")).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of SimHash near-duplicates.

    Identical rows are deduplicated too. Null and blank texts count as duplicates of each other.
    """
    ship_package(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a non-trivial benchmark item.

    Null and empty texts are kept, and duplicate rows are evaluated independently.
    """
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, their checksum and its position.

    A null or empty text becomes a single EOS token, and a long one is split into full sequences
    plus a remainder. Duplicate rows are packed separately. Extra columns are dropped.
    """
    ship_package(spark)
    chunks_df = pack_documents(docs, read_tokenizer(TOKENIZER_FILE))
    return chunks_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet under ``output``.

    Stages with committed output are skipped, so an interrupted run can be resumed. Use a different
    ``output`` for different inputs; it defaults to a new scratch folder on shared storage.
    """
    output = output or scratch_folder(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = StoredTable(spark, f"{output}/{name}")
        docs = (
            table.read()
            if table.commits()
            else table.replace(stage(spark, docs, sf_dir))
        )
    return docs
