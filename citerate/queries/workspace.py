"""Input tables, default plugins and scratch directory for a built-in query."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from citerate.operators.modelling.scoring import explain
from citerate.operators.modelling.trees import Ensemble
from citerate.operators.pricing.features import CONTRACT_INPUTS, prepare_features
from citerate.operators.retrieval.search import Retriever
from citerate.plans.search import build_approximate_index, open_retriever
from citerate.plugins.encoders import WordVectorEncoder
from citerate.plugins.language_models import DigestModel
from citerate.runtime import ensure_parallelism, scratch_folder, ship_package
from citerate.settings import Settings
from citerate.sources.folders import PackedFolder
from citerate.sources.tables import read_table
from citerate.streaming.feeds import Run, replay


class Workspace:
    """Reads ``<data_dir>/<table>.parquet`` and writes only to its own scratch directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        ship_package(spark)
        self.spark = spark
        self._data_dir = data_dir

    def location(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location(name), name)

    def stream(self, name: str) -> DataFrame:
        return replay(self.spark, self.location(name), name)

    def output(self, name: str) -> str:
        return f"{self._scratch}/{name}"

    def run(self) -> Run:
        return Run(self.output("checkpoint"))

    def settings(self, **overrides) -> Settings:
        """Return settings for the ``passages`` index, using word vectors and the digest model."""
        defaults = {
            "index_location": self.location("passages"),
            "encoder": self.encoder,
            "model": DigestModel(),
        }
        return Settings(**defaults | overrides)

    def folder_settings(self) -> Settings:
        """Return settings for building a new index from the ``doc_files`` document folder."""
        folder = PackedFolder(self.table("doc_files"))
        return self.settings(index_location=self.output("index"), folder=folder)

    def approximate_settings(self, **overrides) -> Settings:
        """Write a new approximate index of ``passages`` and return settings for querying it."""
        location = self.output("index")
        build_approximate_index(self.spark, self.settings(), location)
        return self.settings(index_location=location, approximate=True, **overrides)

    def retriever(self, **overrides) -> Retriever:
        return open_retriever(self.spark, self.settings(**overrides))

    def features(self) -> DataFrame:
        return prepare_features(self.table("motor_contracts"))

    def explained(self) -> DataFrame:
        """Return each contract's features with the imported model's prediction and SHAP values."""
        return explain(ensure_parallelism(self.features()), self.model)

    @cached_property
    def encoder(self) -> WordVectorEncoder:
        return WordVectorEncoder(self.location("word_vectors"))

    @cached_property
    def model(self) -> Ensemble:
        return Ensemble.from_frame(self.table("tree_nodes"), CONTRACT_INPUTS)

    @cached_property
    def _scratch(self) -> str:
        return scratch_folder(self.spark, "query")
