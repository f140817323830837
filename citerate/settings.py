"""Settings shared by the indexing, search, question answering and chat jobs."""

import tomllib
from dataclasses import dataclass

from citerate.operators.retrieval.answers import QUESTION_TEMPLATE, TEMPERATURE
from citerate.operators.retrieval.chunking import Splitter
from citerate.operators.retrieval.conversations import CHAT_TEMPLATE
from citerate.plugins.encoders import (
    Encoder,
    HashingEncoder,
    OnnxSentenceEncoder,
    WordVectorEncoder,
)
from citerate.plugins.extractors import Extractor, form_feed_extractor, pdf_extractor
from citerate.plugins.language_models import DigestModel, HostedModel, LanguageModel
from citerate.sources.folders import DocumentSource, FileFilter, Folder

REPLIES_PER_CHECKPOINT = 1000

_PLUGINS = {
    "encoder": {
        "hashing": HashingEncoder,
        "word_vectors": WordVectorEncoder,
        "onnx": OnnxSentenceEncoder,
    },
    "model": {"digest": DigestModel, "hosted": HostedModel},
    "extractor": {"text": lambda: form_feed_extractor, "pdf": pdf_extractor},
}
_SECTIONS = {"folder": Folder, "file_filter": FileFilter, "splitter": Splitter}


@dataclass(frozen=True)
class Settings:
    """Configuration for locating, building and querying the index.

    Every job requires ``index_location`` and ``encoder``. Indexing a folder also requires
    ``folder``, and question answering requires ``model``.

    With ``approximate``, searches probe only the nearest index cells: ``n_probe`` if set, otherwise
    the number chosen at build time. Tasks that call the model checkpoint their replies every few
    seconds, and at least once every ``replies_per_save`` replies.
    """

    index_location: str
    encoder: Encoder
    folder: DocumentSource | None = None
    model: LanguageModel | None = None
    top_k: int = 3
    temperature: float = TEMPERATURE
    file_filter: FileFilter = FileFilter()
    extractor: Extractor = form_feed_extractor
    splitter: Splitter = Splitter()
    question_template: str = QUESTION_TEMPLATE
    chat_template: str = CHAT_TEMPLATE
    approximate: bool = False
    n_probe: int | None = None
    replies_per_save: int = REPLIES_PER_CHECKPOINT

    def __post_init__(self) -> None:
        self.require("index_location", "encoder", "top_k", "temperature")

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from TOML keyed by field name. A section's ``kind`` selects its plugin."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        for name in config.keys() & _SECTIONS:
            config[name] = _SECTIONS[name](**config[name])
        for name in config.keys() & _PLUGINS:
            kind = (
                config[name].pop("kind", None)
                if isinstance(config[name], dict)
                else None
            )
            if kind not in _PLUGINS[name]:
                raise ValueError(
                    f"[{name}] needs a kind, one of {', '.join(_PLUGINS[name])}"
                )
            config[name] = _PLUGINS[name][kind](**config[name])
        return cls(**config)

    def require(self, *names: str) -> None:
        """Raise ValueError if any of the named settings is missing."""
        missing = [name for name in names if getattr(self, name) in (None, "")]
        if missing:
            raise ValueError(f"missing settings: {', '.join(missing)}")

    def ready_model(self) -> LanguageModel:
        """Return the model after validating that it is configured and has credentials."""
        self.require("model")
        self.model.check()
        return self.model
