"""Pure Python reference implementation of the mirror and its reports, computed per feed."""

import csv
import hashlib
import json
import re
import statistics
from collections import defaultdict
from html.parser import HTMLParser

from seriesmill.functions.cells import MISSING_TOKENS

_URL_PATTERN = re.compile(
    r"(?s)([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
)


def extract_hrefs(page: str | None) -> list[str]:
    """Return the ``href`` values of the anchor tags in an HTML page."""
    hrefs = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a" and "href" in dict(attrs):
                hrefs.append(dict(attrs)["href"] or "")

    AnchorParser().feed(page or "")
    return hrefs


def _remove_dot_segments(path: str) -> str:
    normalized = ""
    while path:
        if prefix_match := re.match(r"\.\.?(/|\Z)", path):
            path = path[prefix_match.end() :]
        elif dot_match := re.match(r"/(\.\.?)(/|\Z)", path):
            path = "/" + path[dot_match.end() :]
            normalized = (
                normalized.rpartition("/")[0] if dot_match[1] == ".." else normalized
            )
        else:
            segment = re.match(r"/?[^/]*", path)[0]
            normalized = normalized + segment
            path = path[len(segment) :]
    return normalized


def resolve(base_url: str | None, link: str) -> str | None:
    """Resolve a link to an absolute URL, following the steps in RFC 3986 section 5.2."""
    base_scheme, base_host, base_path, base_query, _ = _URL_PATTERN.fullmatch(
        base_url or ""
    ).groups("")
    scheme, host, path, query, fragment = _URL_PATTERN.fullmatch(link).groups("")
    if not base_scheme:
        return None
    if scheme or host:
        return (
            (scheme or base_scheme)
            + host
            + _remove_dot_segments(path)
            + query
            + fragment
        )
    if not path:
        return base_scheme + base_host + base_path + (query or base_query) + fragment
    if not path.startswith("/"):
        base_dir = base_path[: base_path.rfind("/") + 1]
        path = ("/" if base_host and not base_path else base_dir) + path
    return base_scheme + base_host + _remove_dot_segments(path) + query + fragment


def number(value, limit: float = 1e15) -> float | None:
    """Parse a value as a float, returning None if it is invalid or out of range."""
    text = str(value).strip()
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    )
    return float(text) if is_decimal and abs(float(text)) < limit else None


def fingerprint(content: bytes | None) -> tuple:
    """Return the size in bytes and the SHA-256 checksum of the content."""
    return (
        (None, None)
        if content is None
        else (len(content), hashlib.sha256(content).hexdigest())
    )


def _is_json(body: str) -> bool:
    try:
        json.loads(body, parse_constant=int)
    except ValueError:
        return False
    return True


def _parse_observations(content: bytes) -> dict | None:
    try:
        lines = [
            line for line in re.split(r"\r?\n", content.decode("utf-8-sig")) if line
        ]
    except UnicodeDecodeError:
        return None
    header, *rows = csv.reader(lines or [""], delimiter="\t")
    columns = [name.strip().lower() for name in header]
    required_columns = ["series_id", "year", "period", "value", "footnote_codes"]
    if any(columns.count(name) != 1 for name in required_columns):
        return None
    observations = {}
    for row in rows:
        fields = dict(zip(columns, row, strict=False))
        series_id, year, period, value, _ = (
            fields.get(name, "") for name in required_columns
        )
        year, value = number(year, 1e4), number(value)
        if None not in (year, value) and not {series_id, period} & set(MISSING_TOKENS):
            observations[series_id.strip(), int(year), period.strip()] = value
    return observations


def _parse_population(body: bytes) -> list[tuple[int, int]]:
    document = json.loads(body)
    data = document.get("data") if isinstance(document, dict) else None
    figures = []
    for record in data if isinstance(data, list) else []:
        if not isinstance(record, dict):
            continue
        fields = {name.strip().lower(): value for name, value in record.items()}
        year = number(fields.get("year"), 1e4)
        population = number(fields.get("population"))
        if None not in (year, population):
            figures.append((int(year), int(population)))
    return figures


class Feed:
    """In-memory reference model of a single feed in a dataset."""

    def __init__(self, tables: dict[str, list[tuple]], feed_id: int, index_url: str):
        self.id, self.index_url = feed_id, index_url
        self.pages = {
            url: page for url, status, page in tables["index_pages"] if status < 400
        }
        self.files = {
            url: body for url, status, _, body in tables["remote_files"] if status < 400
        }
        self.bucket = {
            row[1]: row[3] for row in tables["bucket_objects"] if row[0] == feed_id
        }
        self.answers = [row for row in tables["api_responses"] if row[1] == feed_id]

    def get(self, url: str) -> bytes | None:
        return self.files.get(url.partition("#")[0])

    def file_links(self) -> list[tuple[str, int, str]]:
        links = enumerate(extract_hrefs(self.pages.get(self.index_url)))
        keyed_links = [
            (link.split("/")[-1], pos, resolve(self.index_url, link))
            for pos, link in links
        ]
        return [link for link in keyed_links if link[0] not in ("", ".", "..")]

    def manifest(self) -> dict[str, tuple[int, str]]:
        return {key: (pos, url) for key, pos, url in self.file_links()}

    def tree(self) -> dict[str, int]:
        depths = {self.index_url: 0}
        queue = [self.index_url]
        files = {}
        for page_url in queue:
            for link in extract_hrefs(self.pages.get(page_url)):
                url = resolve(page_url, link).partition("#")[0]
                if "?" in url or not url.startswith(self.index_url):
                    continue
                if not url.endswith("/"):
                    files.setdefault(url.removeprefix(self.index_url), depths[page_url])
                elif url not in depths:
                    depths[url] = depths[page_url] + 1
                    queue.append(url)
        return files

    def mirror(self, protected_key: str | None = None) -> dict[str, str] | None:
        """Sync ``bucket`` and return the action for each key, or None if the sync fails."""
        fetched = {key: self.get(url) for key, (_, url) in self.manifest().items()}
        fetched.pop(protected_key, None)
        if not fetched or None in fetched.values():
            return None
        actions = {key: "stale" for key in self.bucket if key != protected_key}
        for key, content in fetched.items():
            change_type = "unchanged" if self.bucket.get(key) == content else "updated"
            actions[key] = change_type if key in self.bucket else "new"
        self.bucket = fetched | {
            key: body for key, body in self.bucket.items() if key == protected_key
        }
        return actions

    def ingest(self) -> tuple:
        """Update ``bucket`` and return the ingest report row for this feed."""
        actions = self.mirror("population.json")
        ingested_response_id = None
        status = "api failed" if actions else "mirror failed"
        if actions and self.answers:
            response_id, _, _, status_code, body = max(
                self.answers, key=lambda row: (row[2], row[0])
            )
            if status_code < 400 and _is_json(body):
                status = "ingest complete"
                ingested_response_id = response_id
                self.bucket["population.json"] = body.encode()
        applied_actions = list((actions or {}).values())
        counts = [
            applied_actions.count(action)
            for action in ("new", "updated", "unchanged", "stale")
        ]
        return self.id, status, *counts, ingested_response_id, len(self.bucket)

    def strict_reports(self) -> list[tuple]:
        observations = _parse_observations(self.bucket.get("pr.data.0.Current", b""))
        figures = _parse_population(self.bucket["population.json"])
        if observations is None or not figures:
            return []
        populations = [
            population for year, population in figures if 2013 <= year <= 2018
        ]
        mean = statistics.fmean(populations) if populations else None
        stddev = statistics.stdev(populations) if len(populations) > 1 else None
        rows = [("population_stats", None, None, None, None, None, mean, stddev)]
        totals = defaultdict(lambda: defaultdict(float))
        for (series_id, year, period), value in observations.items():
            totals[series_id][year] += value
            if (series_id, period) == ("PRS30006032", "Q01"):
                matches = [
                    population
                    for figure_year, population in figures
                    if figure_year == year
                ] or [None]
                observation = "series_population", series_id, year, period, value
                rows += [
                    (*observation, population, None, None) for population in matches
                ]
        for series_id, yearly_totals in totals.items():
            total, year = min(
                (-round(total, 6), year) for year, total in yearly_totals.items()
            )
            rows.append(("best_year", series_id, year, None, -total, None, None, None))
        return [(self.id, *row) for row in rows]


def build_feeds(tables: dict[str, list[tuple]]) -> list[Feed]:
    """Build a ``Feed`` for each feed in the dataset, with its bucket in the initial state."""
    return [
        Feed(tables, feed_id, index_url) for feed_id, _, index_url, _ in tables["feeds"]
    ]
