"""Tests for authentication and crawling against a fake portal, without network access.

The site, username, password and cookies are dummy test values.
"""

import io
import urllib.parse
import urllib.request
import urllib.response
from email.message import Message
from functools import partial
from pathlib import Path

import pytest
import yaml

from loanlake import cli
from loanlake.config import SourceConfig
from loanlake.sources.downloads import crawl
from loanlake.sources.web import Fetcher, FetchError
from tests.builders import make_df, line, text, make_zip
from tests.support import collect_rows

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "examples/loanlake.yaml"
PORTAL_URL = "https://loans.example/portal"
PORTAL_CONTENT = {
    "Data/index.html": b'<a href="data_time_1.zip">one</a> <a href="data_time_gone.zip">two</a>',
    "Data/data_time_1.zip": make_zip(
        ("a.txt", text(line("A", "202001"), line("A", "202002")))
    ),
}


class FakePortalHandler(urllib.request.BaseHandler):
    handler_order = 1

    def https_open(self, request):
        path = request.full_url.removeprefix(f"{PORTAL_URL}/")
        form = dict(urllib.parse.parse_qsl((request.data or b"").decode()))
        cookies = request.get_header("Cookie", "")
        headers = Message()
        if path == "login" and form == {
            "username": "ada",
            "password": "made-up & $ecret",
        }:
            headers["Set-Cookie"], status = "user=ada; Path=/", 200
        elif path == "terms" and "user=ada" in cookies and form == {"agree": "yes"}:
            headers["Set-Cookie"], status = "agreed=1; Path=/", 200
        elif "user=ada" in cookies and "agreed=1" in cookies:
            status = 200 if path in PORTAL_CONTENT else 404
        else:
            status = 403
        body = io.BytesIO(PORTAL_CONTENT.get(path, b"") if status == 200 else b"")
        response = urllib.response.addinfourl(body, headers, request.full_url, status)
        response.msg = ""
        return response


@pytest.fixture
def credentials(monkeypatch):
    monkeypatch.setenv("PORTAL_USER", "ada")
    monkeypatch.setenv("PORTAL_PASSWORD", "made-up & $ecret")


def sign_in():
    fetcher = Fetcher(handlers=(FakePortalHandler,), connections=2)
    return SourceConfig.read(str(EXAMPLE_CONFIG_PATH), "alder").sign_in(fetcher)


def test_tasks_send_session_cookies_only_to_portal_host(
    spark, credentials, sent_by_value
):
    urls_df = make_df(
        spark,
        "url string",
        (f"{PORTAL_URL}/Data/index.html",),
        ("https://other.example/",),
    )
    portal_row, external_row = sorted(
        collect_rows(crawl(urls_df, sign_in()).select("page_url", "html", "error"))
    )
    assert portal_row[1:] == (PORTAL_CONTENT["Data/index.html"].decode(), None)
    assert external_row[1] is None and "403" in external_row[2]


def test_sign_in_rejects_wrong_or_missing_password(credentials, monkeypatch):
    monkeypatch.setenv("PORTAL_PASSWORD", "wrong")
    with pytest.raises(FetchError, match="403"):
        sign_in()
    monkeypatch.delenv("PORTAL_PASSWORD")
    with pytest.raises(ValueError, match="PORTAL_PASSWORD"):
        sign_in()


def test_fetch_command_authenticates_and_loads_table(
    spark, tmp_path, credentials, sent_by_value, monkeypatch, capsys
):
    config = yaml.safe_load(
        EXAMPLE_CONFIG_PATH.read_text().replace(" /data/", f" {tmp_path}/")
    )
    del config["spark"]
    (tmp_path / "config.yaml").write_text(yaml.safe_dump(config))
    monkeypatch.setattr(
        cli, "Fetcher", partial(Fetcher, handlers=(FakePortalHandler,), connections=2)
    )
    cli.main(["fetch", "--config", f"{tmp_path}/config.yaml", "--source", "alder"])
    assert spark.read.parquet(f"{tmp_path}/warehouse/alder").count() == 2
    assert "404" in capsys.readouterr().out
