"""Naive Python reference implementations of the parsers, for results that SQL cannot express.

They use different techniques from the library: an element tree for HTML and the ``csv`` module for files.
"""

import csv
import io
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from datetime import date
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

from postloom.model import POSTING_COLUMNS
from tests.support import read_input_rows

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
OPEN_ENDED_PATTERN = re.compile("상시채용|채용시|상시")


class _HtmlTreeParser(HTMLParser):
    """Parse well-formed HTML into an element tree."""

    def __init__(self, html: str):
        super().__init__()
        self.builder = TreeBuilder()
        self.feed(f"<root>{html}</root>")
        self.root = self.builder.close()

    def handle_starttag(self, tag, attrs):
        self.builder.start(tag, dict(attrs))
        if tag in ("br", "img"):
            self.builder.end(tag)

    def handle_endtag(self, tag):
        self.builder.end(tag)

    def handle_comment(self, data):
        self.handle_starttag("br", [])

    def handle_data(self, data):
        self.builder.data(data)


def _find_descendants(parents: list[Element], tag: str, *classes: str) -> list[Element]:
    """Return the descendants of the first element in ``parents`` that match the tag and classes."""
    descendants = [
        element for parent in parents[:1] for element in parent.findall(f".//{tag}")
    ]
    return [
        element
        for element in descendants
        if set(classes) <= set(element.get("class", "").split())
    ]


def _packed_text(elements: list[Element]) -> str:
    return "".join(
        fragment.strip() for element in elements[:1] for fragment in element.itertext()
    )


def _flowing_text(elements: list[Element]) -> str:
    return "".join(
        fragment for element in elements[:1] for fragment in element.itertext()
    ).strip()


def keywords(data_dir: str, rule_set: str) -> list[str]:
    """Return the non-empty keywords of a rule set, ordered by rule ID."""
    rules = sorted(
        read_input_rows(data_dir, "keyword_rules"), key=lambda rule: rule["rule_id"]
    )
    return [
        rule["keyword"]
        for rule in rules
        if rule["rule_set"] == rule_set and rule["keyword"]
    ]


def find_keywords(text: str, candidates: list[str]) -> list[str]:
    """Return the candidate keywords that occur in the text, ignoring case."""
    return [
        keyword
        for keyword in candidates
        if re.search(re.escape(keyword), text, re.IGNORECASE)
    ]


def successful_fetches(
    data_dir: str, table: str, site: str | None = None
) -> list[dict]:
    """Return a landing table's HTTP 200 fetches, deduplicated and ordered by fetch ID."""
    fetches = {
        row["fetch_id"]: row
        for row in read_input_rows(data_dir, table)
        if row["http_status"] == 200
    }
    return [
        fetches[fetch_id]
        for fetch_id in sorted(fetches)
        if fetches[fetch_id].get("source") == site
    ]


def first_per_key(rows, *key_columns: str) -> list[dict]:
    """Return the first row for each key, preserving input order."""
    first_rows: dict[tuple, dict] = {}
    for row in rows:
        first_rows.setdefault(tuple(row[name] for name in key_columns), row)
    return list(first_rows.values())


def _json_field(page: dict, name: str):
    try:
        return json.loads(page["body"]).get(name)
    except (AttributeError, TypeError, ValueError):
        return None


def json_listings(
    data_dir: str, site: str, title_field: str, company_field: str
) -> Iterator[dict]:
    """Yield the ID, title and company of each item on a site's JSON pages, with the page's columns."""
    for page in successful_fetches(data_dir, "list_pages", site):
        for item_no, item in enumerate(
            (item or {} for item in _json_field(page, "data") or ()), 1
        ):
            yield page | {
                "item_no": item_no,
                "posting_ref": str(item.get("id") or ""),
                "title": item.get(title_field) or "",
                "company": (item.get(company_field) or {}).get("name") or "",
            }


def site2_cards(data_dir: str) -> Iterator[dict]:
    """Yield each site 2 card that has a title link, with its page's columns."""
    for page in successful_fetches(data_dir, "list_pages", "site2"):
        fragment = _json_field(page, "innerHTML") or ""
        for card_no, card in enumerate(
            _find_descendants([_HtmlTreeParser(fragment).root], "div", "item_recruit"),
            1,
        ):
            if links := _find_descendants(
                _find_descendants([card], "h2", "job_tit"), "a"
            ):
                yield page | _parse_conditions(
                    _find_descendants(
                        _find_descendants([card], "div", "job_condition"), "span"
                    )
                ) | {
                    "card_no": card_no,
                    "posting_ref": card.get("value", ""),
                    "title": links[0].get("title", "").strip() or _packed_text(links),
                    "company": _packed_text(
                        _find_descendants([card], "strong", "corp_name")
                    ),
                    "date_label": _packed_text(
                        _find_descendants([card], "span", "date")
                    ),
                }


def _parse_conditions(spans: list[Element]) -> dict:
    locations = {
        span: " ".join(_packed_text([a]) for a in _find_descendants([span], "a"))
        for span in spans
        if _find_descendants([span], "a")
    }
    location_index = next(
        (index for index, span in enumerate(spans) if locations.get(span)), len(spans)
    )
    texts = [
        _packed_text([span])
        for index, span in enumerate(spans)
        if span not in locations or index > location_index
    ]
    experience_levels = [
        text for text in texts if re.search("신입|경력", text) and "학력" not in text
    ]
    employment_types = [
        text
        for text in texts
        if text not in experience_levels
        and re.search("정규직|계약직|인턴|프리랜서|파견직", text)
    ]
    return {
        "location": next(filter(None, locations.values()), ""),
        "experience": ["", *experience_levels][-1],
        "employment_type": ["", *employment_types][-1],
    }


def _parse_month_day(label: str, run_date: date, *patterns: str) -> str:
    for month, day_of_month in (
        map(int, pair) for pattern in patterns for pair in re.findall(pattern, label)
    ):
        return (
            f"{run_date.year + (month < run_date.month)}-{month:02}-{day_of_month:02}"
        )
    return "상시채용" if OPEN_ENDED_PATTERN.fullmatch(label) else label


def parse_card_deadline(label: str, run_date: date) -> str:
    """Resolve a site 2 deadline label relative to the run date."""
    offsets = (
        [0] * ("오늘" in label)
        + [1] * ("내일" in label)
        + list(map(int, re.findall("D-([0-9]+)", label)))
    )
    if not offsets:
        return _parse_month_day(
            label or "상시", run_date, r"~([0-9]+)\.([0-9]+)", r"~\s*([0-9]+)/([0-9]+)"
        )
    deadline_ordinal = run_date.toordinal() + offsets[0]
    return (
        str(date.fromordinal(deadline_ordinal))
        if deadline_ordinal <= date.max.toordinal()
        else label
    )


def _posting_links(root: Element) -> list[tuple[Element, str]]:
    link_matches = [
        (link, re.search("/Recruit/GI_Read/([^?]*)", link.get("href", "")))
        for link in _find_descendants([root], "a")
    ]
    return [
        (link, match[1] if re.fullmatch("[0-9]+", match[1]) else "")
        for link, match in link_matches
        if match
    ]


def site3_cards(data_dir: str) -> Iterator[dict]:
    """Yield each site 3 card that has a title, with its page's columns."""
    for page in successful_fetches(data_dir, "list_pages", "site3"):
        root = _HtmlTreeParser(page["body"] or "").root
        cards = []
        for link_no, (link, ref) in enumerate(_posting_links(root), 1):
            ancestors = [
                div for div in _find_descendants([root], "div") if link in div.iter()
            ][::-1]
            cards.append(
                {
                    "link_no": link_no,
                    "posting_ref": ref,
                    "url": f"https://site3.example/Recruit/GI_Read/{ref}",
                    "title": _flowing_text(
                        _find_descendants(ancestors, "span", "text-typo-b1-18")
                    ),
                    "company": _flowing_text(
                        _find_descendants(
                            ancestors, "span", "text-gray700", "text-typo-b2-16"
                        )
                    ),
                }
            )
        yield from (
            page | card
            for card in first_per_key(cards, "posting_ref")
            if card["posting_ref"] and card["title"]
        )


def listings(data_dir: str) -> list[dict]:
    """Return the listings from all four sites."""
    return [
        *json_listings(data_dir, "site1", "position", "company"),
        *(card | {"item_no": card["card_no"]} for card in site2_cards(data_dir)),
        *(card | {"item_no": card["link_no"]} for card in site3_cards(data_dir)),
        *json_listings(data_dir, "site4", "title", "organization"),
    ]


def site3_label_counts(data_dir: str) -> Iterator[dict]:
    """Yield counts of postings and of labels with the company CSS class for each site 3 page."""
    ui_labels = keywords(data_dir, "ui_label")
    for page in successful_fetches(data_dir, "list_pages", "site3"):
        root = _HtmlTreeParser(page["body"] or "").root
        labels = [
            text
            for span in _find_descendants([root], "span", "text-typo-b2-16")
            if (text := _flowing_text([span]))
        ]
        companies = [text for text in labels if text not in ui_labels]
        postings = {ref for _, ref in _posting_links(root) if ref}
        yield page | {
            "labels_before": len(labels),
            "labels_removed": len(labels) - len(companies),
            "labels_after": len(companies),
            "postings": len(postings),
            "aligned": len(companies) == len(postings),
        }


def site3_details(data_dir: str) -> Iterator[dict]:
    """Yield the first successful detail fetch per run date and posting, with its parsed fields."""
    field_patterns = {
        "experience": "신입|경력",
        "location": "|".join(map(re.escape, keywords(data_dir, "region"))),
        "salary": "만원|연봉|내규|협의|면접 후",
        "deadline": f"~|^({OPEN_ENDED_PATTERN.pattern})$",
    }
    for fetch in first_per_key(
        successful_fetches(data_dir, "site3_details"), "run_date", "posting_ref"
    ):
        texts = [span.strip() for span in fetch["spans"] or () if span and span.strip()]
        fields = dict.fromkeys(field_patterns, "")
        for text in texts[2:]:
            field = next(
                (
                    name
                    for name in fields
                    if not fields[name] and re.search(field_patterns[name], text)
                ),
                None,
            )
            if field == "experience":
                fields[field] = [*re.findall("[0-9]+", text), "0" * ("신입" in text)][0]
            elif field:
                fields[field] = text
        fields["deadline"] = _parse_month_day(
            fields["deadline"], fetch["run_date"], "~([0-9]+)/([0-9]+)"
        )
        yield fetch | fields | {"employment_type": "".join(texts[1:2])}


def _card_to_posting(card: dict) -> dict:
    return (
        dict.fromkeys(POSTING_COLUMNS, "")
        | card
        | {"crawled_at": f"{card['fetched_at']:%Y-%m-%d %H:%M}"}
    )


def site2_postings(data_dir: str) -> list[dict]:
    """Build the site 2 source table in listing order."""
    include_keywords, exclude_keywords, skills = (
        keywords(data_dir, name) for name in ("title_include", "title_exclude", "skill")
    )
    postings = [
        _card_to_posting(card)
        | {
            "url": card["posting_ref"]
            and f"https://site2.example/view?rec_idx={card['posting_ref']}",
            "skills": ", ".join(find_keywords(card["title"], skills)),
            "deadline": parse_card_deadline(card["date_label"], card["run_date"]),
        }
        for card in site2_cards(data_dir)
        if find_keywords(card["title"], include_keywords)
        and not find_keywords(card["title"], exclude_keywords)
    ]
    return first_per_key(postings, "run_date", "url")


def site3_postings(data_dir: str) -> list[dict]:
    """Build the site 3 source table in listing order."""
    exclude_keywords = keywords(data_dir, "title_exclude")
    skills = keywords(data_dir, "skill")
    details = {
        (detail["run_date"], detail["posting_ref"]): {
            name: detail[name] for name in POSTING_COLUMNS if name in detail
        }
        | {"description": text[:2000], "skills": ", ".join(find_keywords(text, skills))}
        for detail in site3_details(data_dir)
        for text in [detail["body_text"] or ""]
    }
    return [
        _card_to_posting(card)
        | details.get((card["run_date"], card["posting_ref"]), {"deadline": "상시채용"})
        for card in first_per_key(site3_cards(data_dir), "run_date", "url")
        if not find_keywords(card["title"], exclude_keywords)
    ]


def _fetch_outcome(fetch: dict) -> str:
    if fetch["http_status"] != 200:
        return "http_error" if fetch["http_status"] else "no_response"
    if not any(fetch.get(name) for name in ("body", "spans", "body_text")):
        return "empty"
    try:
        return (
            "ok"
            if isinstance(json.loads(fetch.get("body", "{}")), dict)
            else "bad_json"
        )
    except ValueError:
        return "bad_json"


def detail_outcomes(data_dir: str) -> dict[tuple, list[str]]:
    """Return detail fetch outcomes in fetch order, grouped by site, run date and posting."""
    outcomes = defaultdict(list)
    for site in ("site1", "site3"):
        fetches = {
            row["fetch_id"]: row for row in read_input_rows(data_dir, f"{site}_details")
        }
        for _, fetch in sorted(fetches.items()):
            outcomes[site, fetch["run_date"], fetch["posting_ref"]].append(
                _fetch_outcome(fetch)
            )
    return outcomes


def parse_collector_files(data_dir: str) -> Iterator[dict]:
    """Yield each collector file with its parse ``status`` and, on success, its ``header`` and ``rows``."""
    for file in read_input_rows(data_dir, "source_files"):
        text = file["csv_text"] or ""
        if text.count('"') % 2 or not text.strip(f"\r\n{BOM}"):
            yield file | {
                "status": "cut" if text.count('"') else "empty",
                "header": [],
                "rows": [],
            }
            continue
        # Mask lone carriage returns while parsing; the csv module would treat them as record terminators.
        masked = io.StringIO(re.sub("\r(?!\n)", "\0", text.lstrip(BOM)), newline="")
        header, *rows = (
            [cell.replace("\0", "\r") for cell in row]
            for row in csv.reader(masked)
            if row
        )
        yield file | {
            "status": "ok",
            "header": [name.replace(BOM, "").strip() for name in header],
            "rows": rows,
        }


def file_records(data_dir: str) -> Iterator[dict]:
    """Yield the valid records from all collector files, mapped to the posting columns."""
    for file in parse_collector_files(data_dir):
        for record_no, row in enumerate(file["rows"], 1):
            if not any(row[len(file["header"]) :]):
                padded = row + [""] * len(file["header"])
                cells = {
                    name: padded[file["header"].index(name)] for name in file["header"]
                }
                record = (
                    dict.fromkeys(POSTING_COLUMNS, "")
                    | cells
                    | file
                    | {"record_no": record_no}
                )
                yield record | {
                    name: record[name] or "미공개"
                    for name in ("employment_type", "salary")
                }
