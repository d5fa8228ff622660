"""The fetch operator with an in-process transport (responses made up for the test)."""

from candela.sources.fetch import fetch_candles
from candela.sources.payloads import ingest_candle_payloads


def test_fetch_calls_once_per_request_and_keeps_failures(spark):
    requests = spark.createDataFrame(
        [
            ("NSE_EQ|A", "day", "2024-11-02", "2024-10-02", "NSE_EQ%7CA/day/2024-11-02/2024-10-02"),
            ("NSE_EQ|B", "day", "2024-11-02", "2024-10-02", "NSE_EQ%7CB/day/2024-11-02/2024-10-02"),
            ("NSE_EQ|C", "day", "2024-11-02", "2024-10-02", "NSE_EQ%7CC/day/2024-11-02/2024-10-02"),
        ],
        "instrument_key string, interval string, to_date string, from_date string, request_path string",
    )

    # Made-up service answers: one success, one server error, one transport failure.
    def transport(req):
        if req["instrument_key"].endswith("A"):
            return 200, '{"status":"success","data":{"candles":[["2024-10-03T00:00:00+05:30",1,2,0.5,1.5,100,0]]}}', None
        if req["instrument_key"].endswith("B"):
            return 500, "Internal Server Error", None
        return None, None, "timeout"

    calls = spark.sparkContext.accumulator(0)

    def counting(req):
        calls.add(1)
        return transport(req)

    got = fetch_candles(requests, counting, partitions=2, materialise=True)
    rows = {r.instrument_key: r for r in got.collect()}
    assert len(rows) == 3
    assert rows["NSE_EQ|A"].http_status == 200 and rows["NSE_EQ|B"].http_status == 500
    assert rows["NSE_EQ|C"].http_status is None and rows["NSE_EQ|C"].error == "timeout"
    payloads = got.selectExpr(
        "monotonically_increasing_id() AS request_id", "instrument_key", "http_status", "body"
    )
    candles, quarantine = ingest_candle_payloads(payloads)
    assert candles.count() == 1 and quarantine.count() == 2
    # The saved responses are reused: every request was sent exactly once.
    assert calls.value == 3


class _FakeResponse:
    status = 200

    def __init__(self, body: bytes):
        self._body = body

    def read(self):
        return self._body

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_transport_builds_the_url_and_captures_errors(monkeypatch):
    import io
    import urllib.error
    import urllib.request

    from candela.sources.fetch import HttpTransport

    seen = []

    # Made-up service behaviour: one success, one HTTP error, one network failure.
    def fake_urlopen(req, timeout):
        seen.append((req.full_url, req.get_header("Accept"), timeout))
        if "A" in req.full_url:
            return _FakeResponse(b'{"status":"success","data":{"candles":[]}}')
        if "B" in req.full_url:
            raise urllib.error.HTTPError(req.full_url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down"))
        raise OSError("network unreachable")

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    t = HttpTransport("https://service.example/v2/historical-candle/", timeout=3.0, attempts=1)
    assert t({"request_path": "NSE_EQ%7CA/day/2024-11-02/2024-10-02"})[0] == 200
    assert t({"request_path": "NSE_EQ%7CB/day/2024-11-02/2024-10-02"})[:2] == (429, "slow down")
    status, body, error = t({"request_path": "NSE_EQ%7CC/day/2024-11-02/2024-10-02"})
    assert status is None and body is None and "network unreachable" in error
    assert seen[0] == ("https://service.example/v2/historical-candle/NSE_EQ%7CA/day/2024-11-02/2024-10-02", "application/json", 3.0)


def test_candle_history_of_the_first_members(spark):
    from candela.plans.history import candle_history

    # Made-up instruments, members and service answers.
    instruments = spark.createDataFrame(
        [("NSE_EQ|INQ1",), ("NSE_EQ|INQ2",), ("BSE_EQ|INQ1",), ("NSE_EQ|INQ9",)], "instrument_key string"
    )
    members = spark.createDataFrame(
        [("Alpha Ltd.", "Metals", "ALPHA", "EQ", "INQ1"), ("Beta Ltd.", "Metals", "BETA", "EQ", "INQ2"),
         ("Zeta Ltd.", "Metals", "ZETA", "EQ", "INQ9")],
        "company_name string, industry string, symbol string, series string, ISIN_code string",
    )
    body = '{"status":"success","data":{"candles":[["2024-10-04T00:00:00+05:30",2,3,1,2.5,10,0],["2024-10-03T00:00:00+05:30",1,2,0.5,1.5,5,0]]}}'

    def transport(req):
        return (200, body, None) if "INQ1" in req["request_path"] else (500, "error", None)

    got = candle_history(instruments, members, transport, n=2)
    assert got.requests.count() == 2
    rows = got.candles.collect()
    assert [c for c in got.candles.columns[:2]] == ["ISIN_code", "instrument_key"]
    assert {r.instrument_key for r in rows} == {"NSE_EQ|INQ1"} and len(rows) == 2
    assert [r.reason for r in got.quarantine.collect()] == ["http_error"]


def test_http_transport_retries_throttling_with_backoff(monkeypatch):
    import io
    import urllib.error
    import urllib.request

    from candela.sources.fetch import HttpTransport

    answers = ["throttle", "throttle", "ok"]
    waits = []

    # Made-up service: throttles twice, then answers.
    def fake_urlopen(req, timeout):
        kind = answers.pop(0)
        if kind == "throttle":
            raise urllib.error.HTTPError(req.full_url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down"))
        return _FakeResponse(b'{"status":"success","data":{"candles":[]}}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    t = HttpTransport("https://service.example", attempts=3, backoff_seconds=0.25, sleep=waits.append)
    assert t({"request_path": "x"})[0] == 200
    assert waits == [0.25, 0.5]
    # A client error is final: no retry.
    answers[:] = []

    def not_found(req, timeout):
        raise urllib.error.HTTPError(req.full_url, 404, "Not Found", {}, io.BytesIO(b"missing"))

    monkeypatch.setattr(urllib.request, "urlopen", not_found)
    waits.clear()
    assert t({"request_path": "y"})[:2] == (404, "missing") and waits == []


def test_service_run_sends_each_request_once(spark, tmp_path):
    from candela.plans.etl_run import run_service_etl

    # Members, instruments and the service's answers are made up for the test.
    isins = [f"INQ{i}" for i in range(4)]
    members = spark.createDataFrame(
        [(f"Company {i}", "Metals", i, "EQ", i) for i in isins],
        "company_name string, industry string, symbol string, series string, ISIN_code string",
    )
    requests = spark.createDataFrame(
        [(f"NSE_EQ|{i}", "day", "2024-11-02", "2024-10-02", i) for i in isins],
        "instrument_key string, interval string, to_date string, from_date string, request_path string",
    )
    calls = tmp_path / "calls"
    calls.mkdir()
    body = '{"status":"success","data":{"candles":[["2024-10-04T00:00:00+05:30",2,3,1,2.5,10,0],["2024-10-03T00:00:00+05:30",1,2,0.5,1.5,5,0]]}}'

    def transport(request):
        with open(f"{calls}/{request['request_path']}", "a") as log:
            log.write("x")
        return 200, body, None

    out = run_service_etl(requests, transport, members, requests.select("instrument_key"), str(tmp_path / "out"))
    assert {p.name: p.read_text() for p in calls.iterdir()} == dict.fromkeys(isins, "x")
    assert (out.daily.count(), out.rsi.count(), out.weekly.count(), out.monthly.count()) == (8, 8, 4, 4)


def test_overlapping_ranges_give_each_candle_once(spark):
    from candela.plans.history import fetch_history

    # Made-up requests and answers: the ranges share 3 October, and the newer answer corrects it.
    requests = spark.createDataFrame(
        [("NSE_EQ|A", "day", "2024-10-04", "2024-10-03", "old", 1), ("NSE_EQ|A", "day", "2024-10-03", "2024-10-02", "new", 2),
         ("NSE_EQ|A", "day", "2024-10-05", "2024-10-02", "failed", 3)],
        "instrument_key string, interval string, to_date string, from_date string, request_path string, priority long",
    )

    def transport(request):
        if request["request_path"] == "failed":
            return 500, "", None
        days, close = ((4, 3), 1) if request["request_path"] == "old" else ((3, 3, 2), 2)
        candles = ",".join(f'["2024-10-0{day}T00:00:00+05:30",1,1,1,{close + i / 4},1,0]' for i, day in enumerate(days))
        return 200, f'{{"status":"success","data":{{"candles":[{candles}]}}}}', None

    found = fetch_history(requests, transport)
    assert {(r.timestamp.day, r.close) for r in found.candles.collect()} == {(4, 1.0), (3, 2.0), (2, 2.5)}
    assert found.candles.count() == 3 and found.quarantine.count() == 1
