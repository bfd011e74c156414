"""Clients for the ad service management API: a live HTTP client and a replay of recorded responses."""

import os
import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from http.client import HTTPException
from itertools import count, islice
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwright.operators.skew import salted_join
from floorwright.operators.sliced_window import SlicedWindow, count_preceding
from floorwright.schemas import (
    ARRAY_SETTING_COLUMNS,
    OPTIONAL_EXPERIMENT_FIELDS,
    UNIT_EXPERIMENTS_SCHEMA,
)
from floorwright.workspace import materialize

API_KEY_ENV_VAR = "FLOORWRIGHT_API_KEY"
DEFAULT_CONNECTIONS = 8
MAX_UPDATE_ATTEMPTS = 3


class ServiceError(OSError):
    """Raised when the service rejects a request or is unreachable."""


class ServiceResponse(NamedTuple):
    """The result of one request attempt. With no response, the status is None and the body may hold the error."""

    status_code: int | None = None
    body: str | None = None
    delay_ms: int | None = None

    @property
    def succeeded(self) -> bool:
        return self.status_code is not None and not 400 <= self.status_code <= 599

    @property
    def is_passing_trouble(self) -> bool:
        return self.status_code in (None, 429) or 500 <= self.status_code <= 599


# Takes a payload row and yields one response per attempt. Requests are sent lazily, as the iterator is consumed.
Connection = Callable[[dict], Iterator[ServiceResponse]]


def retry_transient_errors(
    attempts: Iterator[ServiceResponse], max_attempts: int
) -> list[ServiceResponse]:
    """Retry on transient errors, up to ``max_attempts`` attempts in total, and return all responses."""
    responses = []
    for response in islice(attempts, max_attempts):
        responses.append(response)
        if not response.is_passing_trouble:
            break
    return responses


class AdService(Protocol):
    """The service operations required by a floor update."""

    def listings(self, accounts: DataFrame, stage: str) -> DataFrame:
        """Return the ``service_listings`` rows for each ``customer_id``. A failed request produces an error row."""

    def route(self, payloads: DataFrame) -> DataFrame:
        """Partition ``payloads`` by ``group_id`` for sending and add any columns a `Connection` needs."""

    def connector(self) -> Callable[[], Connection]:
        """Return a `Connection` factory for use in a task. Each connection gets all of a group's payloads, in order."""


@dataclass(frozen=True)
class HttpAdService:
    """HTTP client for the ad service, with timeouts and exponential backoff.

    Attributes:
        api_key: Returns a customer's API key. Called on the executors, so keys never appear in a query plan or table.
        connections: Number of concurrent requests.
        attempts: Maximum number of attempts per read.
        send: Performs one request, like ``urlopen``.
    """

    base_url: str
    api_key: Callable[[int], str]
    connections: int = DEFAULT_CONNECTIONS
    timeout_seconds: float = 30.0
    attempts: int = 4
    first_pause_seconds: float = 0.5
    send: Callable = urlopen

    def listings(self, accounts: DataFrame, stage: str) -> DataFrame:
        def fetch_listings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            schema = pa.schema(
                {
                    "customer_id": pa.int64(),
                    "status_code": pa.int32(),
                    "body": pa.string(),
                }
            )
            for customer_id in (
                value for batch in batches for value in batch["customer_id"].to_pylist()
            ):
                response = retry_transient_errors(
                    self._attempts(customer_id, ["ad_units"], ARRAY_SETTING_COLUMNS),
                    self.attempts,
                )[-1]
                yield pa.record_batch(
                    [[customer_id], [response.status_code], [response.body]], schema
                )

        customer_ids = (
            accounts.select("customer_id")
            .distinct()
            .repartition(self.connections, "customer_id")
        )
        pages = customer_ids.mapInArrow(
            fetch_listings, "customer_id bigint, status_code int, body string"
        )
        return pages.withColumns(
            {"page_id": F.col("customer_id"), "stage": F.lit(stage)}
        )

    def route(self, payloads: DataFrame) -> DataFrame:
        return payloads.repartition(self.connections, "group_id")

    def connector(self) -> Callable[[], Connection]:
        return lambda: self.update_unit

    def update_unit(self, payload: dict) -> Iterator[ServiceResponse]:
        """Replace an ad unit with the payload's ``document``. The request is idempotent."""
        return self._attempts(
            payload["customer_id"],
            ["ad_unit", payload["ad_unit_id"]],
            body=payload["document"],
        )

    def get_unit(
        self,
        customer_id: int,
        unit_id: str,
        fields: Sequence[str] = tuple(ARRAY_SETTING_COLUMNS),
    ) -> str:
        """Fetch an ad unit as JSON."""
        return self._read(customer_id, ["ad_unit", unit_id], fields)

    def get_experiment(
        self,
        customer_id: int,
        unit_id: str,
        fields: Sequence[str] = tuple(OPTIONAL_EXPERIMENT_FIELDS),
    ) -> str:
        """Fetch an ad unit's experiment as JSON."""
        return self._read(customer_id, ["ad_unit_experiment", unit_id], fields)

    def _read(
        self, customer_id: int, path_segments: list[str], fields: Sequence[str]
    ) -> str:
        response = retry_transient_errors(
            self._attempts(customer_id, path_segments, fields), self.attempts
        )[-1]
        if not response.succeeded:
            status = (
                f"HTTP {response.status_code}" if response.status_code else "no answer"
            )
            raise ServiceError(
                f"GET /{'/'.join(path_segments)} failed with {status}: {response.body}"
            )
        return response.body

    def _attempts(
        self,
        customer_id: int,
        path_segments: list[str],
        fields: Sequence[str] = (),
        body: str | None = None,
    ) -> Iterator[ServiceResponse]:
        path = "/".join(quote(segment, safe="") for segment in path_segments)
        query = f"?{urlencode({'fields': ','.join(fields)})}" if fields else ""
        url = f"{self.base_url.rstrip('/')}/{path}{query}"
        for attempt in count():
            start_time = time.monotonic()
            status_code, text = self._exchange(
                Request(url, body and body.encode()), customer_id
            )
            yield ServiceResponse(
                status_code, text, round(1000 * (time.monotonic() - start_time))
            )
            time.sleep(self.first_pause_seconds * 2**attempt)

    def _exchange(self, request: Request, customer_id: int) -> tuple[int | None, str]:
        try:
            request.add_header("Content-Type", "application/json")
            request.add_unredirected_header("Api-Key", self.api_key(customer_id))
            try:
                response = self.send(request, timeout=self.timeout_seconds)
            except HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, HTTPException) as error:
            return None, repr(error)


@dataclass(frozen=True)
class RecordedService:
    """Replays the responses recorded in the ``service_listings`` and ``service_replies`` tables.

    Each update attempt consumes the next response for its ad unit ID. Once exhausted, attempts get no response.
    """

    pages: DataFrame
    replies: DataFrame

    def listings(self, accounts: DataFrame, stage: str) -> DataFrame:
        pages = self.pages.filter(F.col("stage") == stage)
        customer_ids = accounts.select("customer_id").distinct()
        return salted_join(
            pages, customer_ids, ["customer_id"], "semi", spread_by="page_id"
        )

    def route(self, payloads: DataFrame) -> DataFrame:
        """Assign each ad unit's responses to its payloads in order, up to `MAX_UPDATE_ATTEMPTS` per payload."""
        numbered_payloads = SlicedWindow(["ad_unit_id"], ["tenant_id", "unit_idx"]).add(
            payloads, turn=count_preceding()
        )
        numbered_responses = SlicedWindow(["ad_unit_id"], ["attempt", "reply_id"]).add(
            self.replies, number=count_preceding()
        )
        grouped = numbered_responses.groupBy(
            "ad_unit_id", F.expr(f"number div {MAX_UPDATE_ATTEMPTS}").alias("turn")
        )
        response_chunks = grouped.agg(
            F.sort_array(
                F.collect_list(F.struct("number", *ServiceResponse._fields))
            ).alias("recorded")
        )
        return numbered_payloads.join(
            response_chunks, ["ad_unit_id", "turn"], "left"
        ).repartition("group_id")

    def connector(self) -> Callable[[], Connection]:
        return _create_replay_connection


def _create_replay_connection() -> Connection:
    queues_by_unit: dict[str, deque[ServiceResponse]] = defaultdict(deque)

    def replay_responses(payload: dict) -> Iterator[ServiceResponse]:
        queue = queues_by_unit[payload["ad_unit_id"]]
        queue.extend(
            ServiceResponse(*map(response.get, ServiceResponse._fields))
            for response in payload["recorded"] or ()
        )
        return (queue.popleft() if queue else ServiceResponse() for _ in count())

    return replay_responses


def key_from_environment(customer_id: int) -> str:
    """Read ``FLOORWRIGHT_API_KEY_<customer_id>`` on the executor, falling back to ``FLOORWRIGHT_API_KEY``."""
    key = os.environ.get(f"{API_KEY_ENV_VAR}_{customer_id}") or os.environ.get(
        API_KEY_ENV_VAR
    )
    if not key:
        raise ServiceError(
            f"Neither {API_KEY_ENV_VAR}_{customer_id} nor {API_KEY_ENV_VAR} is set"
        )
    return key


def fetch_units(unit_keys: DataFrame, service: HttpAdService) -> DataFrame:
    """Fetch the ad unit ``json`` for each distinct ``customer_id`` and ``ad_unit_id``. Failures set ``error``."""
    return _fetch(unit_keys, service.get_unit, service.connections)


def fetch_experiments(unit_keys: DataFrame, service: HttpAdService) -> DataFrame:
    """Fetch a ``unit_experiments`` row for each distinct ``customer_id`` and ``ad_unit_id``. Failures set ``error``."""
    responses = _fetch(unit_keys, service.get_experiment, service.connections)
    experiment = F.from_json("json", UNIT_EXPERIMENTS_SCHEMA).dropFields("ad_unit_id")
    return responses.withColumn("experiment", experiment).select(
        "ad_unit_id", "experiment.*", "error"
    )


def _fetch(
    unit_keys: DataFrame, get_document: Callable[[int, str], str], connections: int
) -> DataFrame:
    def try_fetch(unit: dict) -> tuple[str | None, str | None]:
        try:
            return get_document(unit["customer_id"], unit["ad_unit_id"]), None
        except OSError as error:
            return None, str(error)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents, errors = (
                pa.array(column, pa.string())
                for column in zip(*map(try_fetch, batch.to_pylist()))
            )
            yield batch.append_column("json", documents).append_column("error", errors)

    units = (
        unit_keys.select("customer_id", "ad_unit_id")
        .distinct()
        .repartition(connections, "customer_id", "ad_unit_id")
    )
    responses = units.mapInArrow(
        fetch_batches,
        "customer_id bigint, ad_unit_id string, json string, error string",
    )
    return materialize(responses)
