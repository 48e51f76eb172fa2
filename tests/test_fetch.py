"""Tests for fetching, using API stubs. The URL and token are fake, and no network requests are made."""

import contextlib
import io
import json
import urllib.error
import urllib.request
from collections import defaultdict
from dataclasses import dataclass, field

import pytest

from reelmill import commands
from reelmill.plans.fetch import Fetcher, read_landed
from reelmill.schemas import DATE, LONG, TEXT, build_struct
from reelmill.sources.service import (
    PAGE_PATH,
    ServiceClient,
    ServiceError,
    AuthenticationError,
)
from reelmill.sources.tables import read_tables
from tests.builders import DAY_1, create_df
from tests.compare import assert_same_rows, fetch_sql_rows, collect_column_values

ADDRESS = "https://movies.invalid/3"
TOKEN = "made-up-token"
REQUEST_PARAMS = {"language": "en-US", "page": 2}
FEED_RUN_SCHEMA = build_struct(feed_id=LONG, run_date=DATE, language=TEXT)
PAGE_KEY_COLUMNS = ["feed_id", "run_date", "page"]
NOT_FOUND = 404, '{"success": false}'


class TwoFeedApiStub(ServiceClient):
    """Serve a two-page English feed and an unbounded French feed. Both alternate between movie ids 1 and 0."""

    def send(self, path: str, request: dict) -> bytes:
        if "movie_id" in request:
            cast_member = {
                "id": 5,
                "original_name": "Ann",
                "character": "Cook",
                "order": 0,
                "unknown": True,
            }
            response = {"id": request["movie_id"], "cast": [cast_member], "crew": []}
        elif request["language"] == "en-US" and request["page"] > 2:
            response = {"success": False, "status_message": "No such page."}
        else:
            response = {"results": [{"id": request["page"] % 2, "title": "Hit"}]}
        return json.dumps(response).encode()


class PartialOutageApiStub(TwoFeedApiStub):
    """Time out on every request for page 3 or the credits of movie 0."""

    def send(self, path: str, request: dict) -> bytes:
        if request.get("page") == 3 or request.get("movie_id") == 0:
            raise TimeoutError
        return super().send(path, request)

    def wait(self, seconds: float) -> None:
        pass


@dataclass(frozen=True)
class ReplayApiStub(ServiceClient):
    """Replay each request's recorded (status, body) attempts in order, then return a not-found response."""

    attempts: dict = field(default_factory=dict)

    def send(self, path: str, request: dict) -> bytes:
        request_key = tuple(
            request[key]
            for key in (PAGE_KEY_COLUMNS if path == PAGE_PATH else ["movie_id"])
        )
        status, body = (self.attempts.get(request_key) or [NOT_FOUND]).pop(0)
        if status in (None, 429, 502):
            raise ConnectionError
        return (body or "").encode()

    def wait(self, seconds: float) -> None:
        pass


def get_first_usable_body(attempts: list[tuple]) -> str | None:
    for status, body in [*attempts, NOT_FOUND][:11]:
        with contextlib.suppress(ValueError):
            if status not in (None, 429, 502) and isinstance(
                json.loads(body or ""), dict
            ):
                return body
    return None


@pytest.fixture
def answer_with(monkeypatch):
    """Provide a helper that mocks urlopen with a sequence of outcomes and returns the recorded requests and delays."""
    requests, retry_delays = [], []

    def mock_responses(*outcomes):
        def fake_urlopen(request, timeout):
            requests.append(request)
            if isinstance(outcome := outcomes[len(requests) - 1], Exception):
                raise outcome
            return io.BytesIO(outcome)

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        monkeypatch.setattr(
            ServiceClient, "wait", lambda _, seconds: retry_delays.append(seconds)
        )
        return requests, retry_delays

    return mock_responses


def make_http_error(status_code: int) -> urllib.error.HTTPError:
    return urllib.error.HTTPError(
        ADDRESS, status_code, "", {}, io.BytesIO(b'{"success": false}')
    )


def test_client_retries_transient_errors_and_returns_not_found_body(answer_with):
    requests, retry_delays = answer_with(
        ConnectionResetError(),
        b'{"resul',
        b"[]",
        make_http_error(429),
        make_http_error(503),
        make_http_error(404),
    )
    assert (
        ServiceClient(ADDRESS, TOKEN).get(PAGE_PATH, REQUEST_PARAMS)
        == '{"success": false}'
    )
    assert retry_delays == [10, 15, 20, 25, 30]
    assert (
        requests[0].full_url == f"{ADDRESS}/trending/movie/week?language=en-US&page=2"
    )
    assert requests[0].get_header("Authorization") == f"Bearer {TOKEN}"


def test_client_fails_after_ten_retries_without_leaking_token(answer_with):
    requests, retry_delays = answer_with(*[TimeoutError()] * 11)
    client = ServiceClient(ADDRESS, TOKEN)
    with pytest.raises(ServiceError) as exc_info:
        client.get(PAGE_PATH, REQUEST_PARAMS)
    assert (len(requests), sum(retry_delays)) == (11, 325)
    assert TOKEN not in f"{exc_info.value} {client!r}"


def test_fetch_paginates_feeds_and_lands_credits_for_new_movies(spark, tmp_path):
    fetcher = Fetcher(TwoFeedApiStub(ADDRESS, TOKEN), str(tmp_path), connections=2)
    for feed_id, language in enumerate(["en-US", "fr-FR"], 1):
        runs_df = create_df(
            spark,
            FEED_RUN_SCHEMA,
            [{"feed_id": feed_id, "run_date": DAY_1, "language": language}],
        )
        fetcher.fetch(runs_df, stored=spark.range(1))

    pages_df, responses_df = read_tables(
        spark, str(tmp_path), "feed_pages", "credit_responses"
    )
    assert_same_rows(
        pages_df.groupBy("feed_id", "success").count(),
        [(1, None, 2), (1, False, 1), (2, None, 25)],
    )
    assert collect_column_values(pages_df, "fetch_id") == list(range(1, 29))
    credits_df = responses_df.select(
        "fetch_id", "movie_id", "cast_list.person_id", "cast_list.role_name"
    )
    assert_same_rows(credits_df, [(1, 1, [5], ["Cook"]), (2, 1, [5], ["Cook"])])


@pytest.mark.parametrize("status", [401, 403])
def test_authentication_error_is_not_retried(answer_with, status):
    _, retry_delays = answer_with(make_http_error(status))
    with pytest.raises(AuthenticationError, match=str(status)):
        ServiceClient(ADDRESS, TOKEN).get(PAGE_PATH, REQUEST_PARAMS)
    assert not retry_delays


def test_partial_outage_keeps_successful_responses_and_refetches_only_failures(
    spark, tmp_path
):
    landing_dir = str(tmp_path)
    runs_df = create_df(
        spark, FEED_RUN_SCHEMA, [{"feed_id": 1, "run_date": DAY_1, "language": "en-US"}]
    )
    reports = [
        Fetcher(client_cls(ADDRESS, TOKEN), landing_dir, 2).fetch(runs_df)
        for client_cls in (PartialOutageApiStub, TwoFeedApiStub, TwoFeedApiStub)
    ]
    assert [tuple(report.values()) for report in reports] == [
        (3, 2, 2),
        (1, 1, 0),
        (0, 0, 0),
    ]
    landed_df = read_landed(spark, landing_dir, "credit_responses").selectExpr(
        "movie_id", "id", "contains(body, 'unknown')"
    )
    assert_same_rows(landed_df, [(0, None, None), (0, 0, True), (1, 1, True)])
    assert (tmp_path / "feed_pages.parquet" / "run_date=2024-03-01").exists()
    assert (
        commands.harvest(
            spark, f"{tmp_path}/typed", landing_dir, [DAY_1], keep_repeats=False
        )["rows"]
        == 2
    )
    assert commands.harvest_whole(spark, f"{tmp_path}/root", landing_dir, [DAY_1]) == {
        "rows": 2,
        "changed": 2,
    }


def test_each_replayed_request_lands_first_usable_response(spark, larger_dir, tmp_path):
    attempts = defaultdict(list)
    for table, key_columns in (
        ("service_pages", ", ".join(PAGE_KEY_COLUMNS)),
        ("service_credits", "movie_id"),
    ):
        query = f"SELECT {key_columns}, http_status, body FROM '{larger_dir}/{table}.parquet' ORDER BY answer_id"
        for row in fetch_sql_rows(query, larger_dir):
            attempts[row[:-2]].append(row[-2:])
    [recorded_df] = read_tables(spark, larger_dir, "service_pages")
    runs_df = recorded_df.selectExpr(
        "feed_id", "run_date", "'en-US' AS language"
    ).distinct()
    report = Fetcher(
        ReplayApiStub(ADDRESS, TOKEN, attempts=dict(attempts)), str(tmp_path), 3
    ).fetch(runs_df)

    page_rows = (
        read_landed(spark, str(tmp_path), "feed_pages")
        .select(*PAGE_KEY_COLUMNS, "body")
        .collect()
    )
    credit_rows = (
        read_landed(spark, str(tmp_path), "credit_responses")
        .select("movie_id", "body")
        .collect()
    )
    assert all(
        row.body == get_first_usable_body(attempts[row[:-1]])
        for row in page_rows + credit_rows
    )
    failed_count = sum(row.body is None for row in page_rows + credit_rows)
    assert (
        report
        == {
            "pages": len(page_rows),
            "credits": len(credit_rows),
            "unanswered": failed_count,
        }
        and failed_count
    )
