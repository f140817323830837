"""Encoders that add an L2-normalised ``embedding`` column to a DataFrame of text.

Chunks and questions must use the same encoder. Its ``name`` is stored with every vector so that
vectors from different embedding spaces are never compared. Text that cannot be embedded gets null.
"""

import functools
import hashlib
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citerate.functions.text import digest
from citerate.functions.vectors import from_matrix, to_matrix
from citerate.runtime import BROADCAST_BYTES, collect_at_most, materialize
from citerate.sources.filesystem import open_filesystem
from citerate.sources.tables import read_table

EncodeFn = Callable[[list[str]], np.ndarray]

_WORD_PATTERN = regex.compile(r"\p{L}+")


def words(text: str) -> list[str]:
    """Lowercase the text and tokenise it into maximal runs of Unicode letters."""
    return _WORD_PATTERN.findall(text.lower())


class Encoder(ABC):
    name: str
    width: int

    @abstractmethod
    def embed(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the ``embedding`` column."""


class BatchEncoder(Encoder):
    """An encoder that runs batch inference on executors. To plug in a model, implement ``load``."""

    batch_size = 512
    value_type = "float"

    @abstractmethod
    def load(self) -> EncodeFn:
        """Return a function that maps texts to unnormalised vectors. Called once per task.

        The function should return a zero vector for text that cannot be embedded.
        """

    def embed(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        @F.arrow_udf(f"array<{self.value_type}>")
        def embed_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.load()
            for batch in batches:
                for start in range(0, len(batch), self.batch_size):
                    texts = (
                        batch.slice(start, self.batch_size).fill_null("").to_pylist()
                    )
                    yield self._unit_vectors(encode(texts), texts)

        # Mark the UDF nondeterministic so Spark does not rerun the model to filter on its result.
        return df.withColumn("embedding", embed_texts.asNondeterministic()(text_col))

    def _unit_vectors(self, vectors: np.ndarray, texts: list[str]) -> pa.Array:
        if vectors.shape != (len(texts), self.width):
            raise ValueError(
                f"{self.name} gave shape {vectors.shape}, not width {self.width}"
            )
        norms = np.sqrt(np.square(vectors, dtype=np.float64).sum(axis=1))
        is_valid = (norms > 0) & np.isfinite(norms) & [bool(text) for text in texts]
        normalised = vectors / np.where(is_valid, norms, 1)[:, None]
        dtype = np.float32 if self.value_type == "float" else np.float64
        return from_matrix(normalised.astype(dtype, copy=False), is_valid)


@dataclass(frozen=True)
class HashingEncoder(BatchEncoder):
    """Encodes word counts with MD5 feature hashing, so it needs no model weights."""

    width: int = 384
    name: str = "hashed-words"
    value_type: str = "float"

    def load(self) -> EncodeFn:
        @functools.lru_cache(maxsize=2**18)
        def get_bucket(word: str) -> int:
            hashed = hashlib.md5(word.encode(), usedforsecurity=False).digest()
            return int.from_bytes(hashed[:4], "big") % self.width

        def count_words(text: str) -> np.ndarray:
            return np.bincount(
                np.fromiter(map(get_bucket, words(text)), np.intp), minlength=self.width
            )

        return lambda texts: np.stack([count_words(text) for text in texts])


@dataclass(frozen=True)
class WordVectorEncoder(Encoder):
    """Sums a text's in-vocabulary word vectors, from a Parquet table of ``word`` and ``weights``.

    The table is read on first use. It is broadcast if it fits within ``broadcast_bytes``, and
    joined otherwise.
    """

    location: str
    name: str = "base-384"
    width: int = 384
    broadcast_bytes: int = BROADCAST_BYTES
    _loaded: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def embed(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        spark = df.sparkSession
        app_id = spark.sparkContext.applicationId
        if app_id not in self._loaded:
            self._loaded[app_id] = self._broadcast(spark)
        encoder = self._loaded[app_id]
        return (
            encoder.embed(df, text_col)
            if encoder
            else self._embed_by_join(df, text_col)
        )

    def _word_vectors(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.location, "word_vectors")

    def _broadcast(self, spark: SparkSession) -> BatchEncoder | None:
        table = collect_at_most(
            self._word_vectors(spark), self.broadcast_bytes // (4 * self.width)
        )
        if table is None:
            return None
        table = table.sort_by("word")
        word_to_index = {word: i for i, word in enumerate(table["word"].to_pylist())}
        weights = to_matrix(table["weights"]).reshape(len(word_to_index), self.width)
        vocabulary = spark.sparkContext.broadcast((word_to_index, weights))
        return _BroadcastWordVectors(vocabulary, self.name, self.width)

    def _embed_by_join(self, df: DataFrame, text_col: str) -> DataFrame:
        @F.arrow_udf("array<string>")
        def split_words(texts: pa.Array) -> pa.Array:
            word_lists = [words(text or "") for text in texts.to_pylist()]
            return pa.array(word_lists, pa.list_(pa.string()))

        keyed_df = df.drop("embedding").withColumn("_text_key", digest(text_col))
        sums_df = (
            keyed_df.dropDuplicates(["_text_key"])
            .select("_text_key", F.explode(split_words(text_col)).alias("word"))
            .groupBy("_text_key", "word")
            .count()
            .join(self._word_vectors(df.sparkSession), "word")
            .repartition("_text_key")
            .select(
                "_text_key", "count", F.posexplode("weights").alias("place", "weight")
            )
            .groupBy("_text_key", "place")
            .agg(F.sum(F.col("weight").cast("double") * F.col("count")).alias("value"))
        )
        vectors_df = (
            sums_df.groupBy("_text_key")
            .agg(
                F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias(
                    "values"
                ),
                F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("length"),
            )
            .filter(F.col("length") > 0)
        )
        normalised = F.transform(
            "values", lambda value: (value / F.col("length")).cast("float")
        )
        # Materialize so both join sides are plain shuffles, which lets Spark split a skewed join.
        embeddings_df = materialize(
            vectors_df.select("_text_key", normalised.alias("embedding"))
        )
        return keyed_df.join(embeddings_df, "_text_key", "left").drop("_text_key")


@dataclass(frozen=True)
class _BroadcastWordVectors(BatchEncoder):
    vocabulary: Broadcast
    name: str
    width: int

    def load(self) -> EncodeFn:
        word_to_index, weights = self.vocabulary.value

        def sum_word_vectors(text: str) -> np.ndarray:
            counts = Counter(map(word_to_index.get, words(text)))
            del counts[None]
            # Summing in vocabulary order makes the result independent of word order.
            indices = sorted(counts)
            return np.array([counts[i] for i in indices], np.float64) @ weights.take(
                indices, 0
            )

        return lambda texts: np.stack([sum_word_vectors(text) for text in texts])


@dataclass(frozen=True)
class OnnxSentenceEncoder(BatchEncoder):
    """A pretrained sentence encoder loaded from ``model.onnx`` and ``tokenizer.json``.

    Token vectors are mean-pooled. Text longer than ``max_tokens`` is split into multiple windows
    rather than truncated. ``folder`` must be readable from every executor.
    """

    folder: str
    name: str
    width: int = 384
    max_tokens: int = 256
    windows_per_run: int = 32

    def load(self) -> EncodeFn:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self._read("tokenizer.json"))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_content_tokens = self.max_tokens - tokenizer.num_special_tokens_to_add(
            False
        )
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(self._read("model.onnx"), options)

        def split_windows(text: str) -> list[list[int]]:
            tokens = tokenizer.encode(text, add_special_tokens=False)
            tokens.truncate(max_content_tokens)
            encodings = [tokens, *tokens.overflowing]
            return [
                tokenizer.post_process(encoding).ids
                for encoding in encodings
                if encoding.ids
            ]

        def encode(texts: list[str]) -> np.ndarray:
            windows = [
                (row, ids)
                for row, text in enumerate(texts)
                for ids in split_windows(text)
            ]
            windows.sort(key=lambda window: len(window[1]))
            vectors = np.zeros((len(texts), self.width))
            for start in range(0, len(windows), self.windows_per_run):
                row_indices, sequences = zip(
                    *windows[start : start + self.windows_per_run]
                )
                np.add.at(
                    vectors, list(row_indices), _sum_token_vectors(session, sequences)
                )
            return vectors

        return encode

    def _read(self, filename: str) -> bytes:
        filesystem, base_path = open_filesystem(self.folder)
        with filesystem.open_input_file(f"{base_path}/{filename}") as file:
            return file.read()


def _sum_token_vectors(session, sequences: tuple[list[int], ...]) -> np.ndarray:
    lengths = np.array([len(sequence) for sequence in sequences])
    attention_mask = np.arange(lengths.max()) < lengths[:, None]
    input_ids = np.zeros(attention_mask.shape, np.int64)
    input_ids[attention_mask] = np.concatenate(sequences)
    inputs = {
        "input_ids": input_ids,
        "attention_mask": attention_mask.astype(np.int64),
        "token_type_ids": np.zeros_like(input_ids),
    }
    states = session.run(
        None, {node.name: inputs[node.name] for node in session.get_inputs()}
    )[0]
    return states.sum(axis=1, where=attention_mask[:, :, None], dtype=np.float64)
