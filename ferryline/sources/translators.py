"""HTTP client for calling translation services from executors."""

import json
import os
import time
from collections.abc import Sequence
from dataclasses import dataclass
from http import HTTPStatus
from urllib import error, request

from ferryline.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class HttpTranslator:
    """JSON API client that sends ``q``, ``source`` and ``target`` and reads ``translatedText``.

    The API key, if required, is read on the executors from the environment variable named by
    ``key_variable``, so it never appears in query plans or logs.
    """

    url: str
    source_language: str = "vi"
    target_language: str = "ja"
    key_variable: str | None = None
    attempts: int = 4
    first_pause_seconds: float = 1.0
    timeout_seconds: float = 60.0

    def __call__(self, phrases: Sequence[str]) -> list[str | None]:
        """Translate each phrase, retrying 429, 5xx and network errors with exponential backoff."""
        for attempt in range(self.attempts - 1):
            try:
                return self._ask(phrases)
            except OSError as exc:
                if not _is_retryable(exc):
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self._ask(phrases)

    def _ask(self, phrases: Sequence[str]) -> list[str | None]:
        body = {
            "q": list(phrases),
            "source": self.source_language,
            "target": self.target_language,
        }
        if self.key_variable:
            body["api_key"] = os.environ[self.key_variable]
        headers = {"Content-Type": "application/json"}
        http_request = request.Request(self.url, json.dumps(body).encode(), headers)
        with request.urlopen(http_request, timeout=self.timeout_seconds) as response:
            translations = json.load(response)["translatedText"]
        if not isinstance(translations, list) or len(translations) != len(phrases):
            raise ValueError(
                f"the service did not answer each of {len(phrases)} phrases once"
            )
        return translations


def _is_retryable(exc: OSError) -> bool:
    if not isinstance(exc, error.HTTPError):
        return True
    return exc.code == HTTPStatus.TOO_MANY_REQUESTS or exc.code >= 500
