"""HTTP client for the remote movie service. It runs inside Spark tasks and needs only the standard library."""

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass, field

# The service's two endpoints.
PAGE_PATH = "/trending/movie/week?language={language}&page={page}"
CREDITS_PATH = "/movie/{movie_id}/credits?language={language}"

# Seconds to wait before each of the ten retries.
RETRY_DELAYS = tuple(range(10, 60, 5))


class ServiceError(ConnectionError):
    """Raised when all retries are exhausted without a usable response."""


class AuthenticationError(RuntimeError):
    """Raised when the service rejects the token, so no request can succeed."""


@dataclass(frozen=True)
class ServiceClient:
    """Bearer-token client for the service at `base_url`. Request parameters are a row's values by column name."""

    base_url: str
    token: str = field(repr=False)
    timeout_seconds: float = 30

    def get(self, path: str, params: dict) -> str:
        """Return the response's JSON object as a string, whether it reports success or failure.

        Retries on connection errors, HTTP 429 and 5xx, and bodies that are truncated or not a JSON object.
        """
        retry_delays = iter(RETRY_DELAYS)
        while True:
            try:
                return _validate_json_object(self.send(path, params))
            except (OSError, http.client.HTTPException, ValueError) as error:
                delay = next(retry_delays, None)
                if delay is None:
                    url = self.url_of(path, params)
                    raise ServiceError(
                        f"no answer from {url} after {len(RETRY_DELAYS)} retries"
                    ) from error
                self.wait(delay)

    def send(self, path: str, params: dict) -> bytes:
        """Send one request. Error bodies explain the failure, so they are returned except for 401, 403, 429 and 5xx."""
        request = urllib.request.Request(
            self.url_of(path, params), headers={"Accept": "application/json"}
        )
        request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.read()
        except urllib.error.HTTPError as error:
            if error.code in (http.HTTPStatus.UNAUTHORIZED, http.HTTPStatus.FORBIDDEN):
                raise AuthenticationError(
                    f"{self.base_url} refused the token with status {error.code}"
                ) from None
            if error.code == http.HTTPStatus.TOO_MANY_REQUESTS or error.code >= 500:
                raise
            return error.read()

    def url_of(self, path: str, params: dict) -> str:
        placeholders = (name for name in params if f"{{{name}}}" in path)
        encoded_params = {
            name: urllib.parse.quote(str(params[name]), safe="")
            for name in placeholders
        }
        return self.base_url.rstrip("/") + path.format(**encoded_params)

    def wait(self, seconds: float) -> None:
        time.sleep(seconds)


def _validate_json_object(body: bytes) -> str:
    text = body.decode()
    if not isinstance(json.loads(text), dict):
        raise ValueError("the answer is no JSON object")
    return text
