"""Language models, which answer one prompt at a time from inside tasks."""

import hashlib
import json
import os
import random
import time
import urllib.error
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from typing import NamedTuple

CompletionFn = Callable[[str], str]


class Reply(NamedTuple):
    """The outcome of a call: an answer, or the reason why there is none."""

    answer: str | None = None
    error: str | None = None


def ask(complete: CompletionFn, prompt: str) -> Reply:
    """Call a model and keep a failure as data."""
    try:
        return Reply(answer=complete(prompt))
    except Exception as failure:
        return Reply(error=f"{type(failure).__name__}: {failure}")


class LanguageModel(ABC):
    """To plug in a model, implement ``connect``. A task makes ``concurrency`` calls at once."""

    name: str
    concurrency: int = 1

    def check(self) -> None:
        """Raise before any work starts if something the model needs is missing."""

    @abstractmethod
    def connect(self, temperature: float) -> CompletionFn:
        """Called once per task. The result maps a prompt to its answer, or raises."""


@dataclass(frozen=True)
class DigestModel(LanguageModel):
    """A free model for dry runs: it answers with the MD5 of the prompt, so any change shows."""

    max_prompt_length: int | None = 8192
    name: str = "digest"

    def connect(self, temperature: float) -> CompletionFn:
        def complete(prompt: str) -> str:
            if (
                self.max_prompt_length is not None
                and len(prompt) > self.max_prompt_length
            ):
                raise ValueError(
                    f"the prompt is longer than {self.max_prompt_length} characters"
                )
            return hashlib.md5(prompt.encode(), usedforsecurity=False).hexdigest()

        return complete


@dataclass(frozen=True)
class HostedModel(LanguageModel):
    """A model behind a ``/chat/completions`` HTTP endpoint.

    The key is read from the environment variable ``key_variable`` wherever a call is made, so it
    never enters a query plan, a column or a serialised task; None is for endpoints without keys.
    Throttled calls, server errors and lost connections are tried again after growing pauses.
    """

    name: str
    base_url: str
    key_variable: str | None = "CITERATE_API_KEY"
    concurrency: int = 4
    timeout_seconds: float = 60.0
    retries: int = 4
    pause_seconds: float = 1.0
    open_url: Callable = urllib.request.urlopen

    def check(self) -> None:
        if self.key_variable and not os.environ.get(self.key_variable):
            raise ValueError(
                f"the model {self.name} needs its key in {self.key_variable}"
            )

    def connect(self, temperature: float) -> CompletionFn:
        self.check()
        url = f"{self.base_url.rstrip('/')}/chat/completions"
        headers = {"Content-Type": "application/json"}

        def complete(prompt: str) -> str:
            body = {
                "model": self.name,
                "temperature": temperature,
                "messages": [{"role": "user", "content": prompt}],
            }
            request = urllib.request.Request(url, json.dumps(body).encode(), headers)
            if self.key_variable:
                key = os.environ[self.key_variable].strip()
                request.add_unredirected_header("Authorization", f"Bearer {key}")
            return (
                self._send_with_retries(request)["choices"][0]["message"]["content"]
                or ""
            )

        return complete

    def _send_with_retries(self, request: urllib.request.Request) -> dict:
        for attempt in range(self.retries):
            try:
                return self._send(request)
            except OSError as failure:
                if not _is_transient(failure):
                    raise
            time.sleep(self.pause_seconds * 2**attempt * random.uniform(0.5, 1.5))
        return self._send(request)

    def _send(self, request: urllib.request.Request) -> dict:
        with self.open_url(request, timeout=self.timeout_seconds) as response:
            return json.load(response)


def _is_transient(failure: OSError) -> bool:
    if not isinstance(failure, urllib.error.HTTPError):
        return True
    busy = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
    return failure.code in busy or failure.code >= HTTPStatus.INTERNAL_SERVER_ERROR
