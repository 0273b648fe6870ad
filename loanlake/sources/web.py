"""HTTP access to a source's portal: signing in, and requests that outlast passing faults."""

from __future__ import annotations

import http.client
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping
from copy import copy
from dataclasses import dataclass, field, replace
from http import HTTPStatus
from http.cookiejar import Cookie, CookieJar
from itertools import count
from typing import BinaryIO, TypeVar
from urllib.error import HTTPError

Result = TypeVar("Result")


class FetchError(OSError):
    """An address that was refused, or that failed on every attempt."""


@dataclass(frozen=True)
class Fetcher:
    """A session with a portal. It can be sent to tasks, of which ``connections`` run at once.

    Broken connections, timeouts and server errors are tried again after a growing pause, while a
    refusal is final. ``handlers`` are further ``urllib`` handlers, such as one for a proxy.
    """

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    cookies: tuple[Cookie, ...] = field(default=(), repr=False)
    handlers: tuple[urllib.request.BaseHandler | type, ...] = ()
    connections: int = 16
    attempts: int = 10
    timeout_seconds: float = 300
    first_pause_seconds: float = 4
    longest_pause_seconds: float = 10

    def submit(self, url: str, form: Mapping[str, str]) -> Fetcher:
        """Post a form, such as a login or consent to terms, and return the session after it."""
        jar = self._jar()
        body = urllib.parse.urlencode(form).encode()
        self._retrying(lambda: self._send(url, jar, body).close())
        return replace(self, cookies=tuple(jar))

    def fetch(self, url: str, consume: Callable[[BinaryIO], Result]) -> Result:
        """Give an address's content to ``consume``, anew on each attempt."""

        def attempt() -> Result:
            with self.open(url) as response:
                return consume(_LengthCheckedResponse(response))

        return self._retrying(attempt)

    def open(self, url: str) -> BinaryIO:
        """A single attempt to get an address."""
        return self._send(url, self._jar())

    def _jar(self) -> CookieJar:
        jar = CookieJar()
        for cookie in self.cookies:
            jar.set_cookie(cookie)
        return jar

    def _send(self, url: str, jar: CookieJar, body: bytes | None = None) -> BinaryIO:
        request = urllib.request.Request(
            urllib.parse.quote(url, safe="%/:?&=@+,;#"), body
        )
        for name, value in self.headers.items():
            # Credentials must not follow a redirect to another host.
            request.add_unredirected_header(name, value)
        handlers = (urllib.request.HTTPCookieProcessor(jar), *map(copy, self.handlers))
        return urllib.request.build_opener(*handlers).open(
            request, timeout=self.timeout_seconds
        )

    def _retrying(self, attempt: Callable[[], Result]) -> Result:
        for number in count(1):
            try:
                return attempt()
            except (OSError, http.client.HTTPException) as error:
                if number >= self.attempts or _is_non_retryable(error):
                    raise FetchError(repr(error)) from error
            pause = self.first_pause_seconds * 2 ** (number - 1)
            time.sleep(min(pause, self.longest_pause_seconds))


def _is_non_retryable(error: Exception) -> bool:
    passing = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
    return (
        isinstance(error, HTTPError) and error.code < 500 and error.code not in passing
    )


class _LengthCheckedResponse:
    """Raises where a response ends before its announced length; a chunked read would not."""

    def __init__(self, response: BinaryIO):
        self._response = response

    def read(self, size: int | None = None) -> bytes:
        chunk = self._response.read(size)
        if not chunk and getattr(self._response, "length", None):
            raise http.client.IncompleteRead(b"", self._response.length)
        return chunk
