"""Seeded generators for input tables, using small value pools so that collisions and edge cases are common.

All postings, pages and files are synthetic test data, and many are intentionally malformed.
"""

import csv
import html
import io
import json
from datetime import date, datetime, time, timedelta
from random import Random

from postloom.model import POSTING_COLUMNS, SITES
from tests.support import make_rule_rows

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

SNAPSHOT_DAYS = [date(2025, 12, day) for day in (1, 2, 3, 5, 6, 9, 10, 11, 20)]
# The last date is a DST transition: the test session's time zone skips from 02:00 to 03:00.
RUN_DAYS = [
    date(2025, 12, 19),
    date(2025, 12, 20),
    date(2025, 12, 23),
    date(2025, 12, 27),
    date(2026, 3, 8),
]

SKILLS = [
    "SQL",
    "sql",
    "MySQL",
    "Python",
    "R",
    "C++",
    "A/B",
    "통계",
    "GA4",
    "Power BI",
    "KPI",
    "퍼널",
    "Git",
    "🚀",
]
VALUES = {
    "company": ["가나"] * 6
    + [
        "(주)가나",
        "가 나㈜",
        "주식회사",
        "Acme",
        "ACME ",
        "다라 HR Search",
        '"마,바"',
        "nan",
    ],
    "title": [
        *["데이터 분석가"] * 4,
        f"데이터{NBSP}분석가",
        "데이터 분석가 🚀",
        "🚀🚀 데이터 분석가",
        "시니어 데이터 분석가",
        "Senior Data Analyst",
        "senior data analysts",
        "International Analyst",
        "Scenarios BI 담당",
        "DA|계약 직",
        "MySQL 과장급",
        "BI",
        " ",
    ],
    "industry": ["금융·보험"] * 4
    + ["IT·플랫폼·SaaS", "교육", "it 서비스", "기타", "헤드헌팅", "금융·보험 외"],
    "location": ["서울", "서울 ", "부산 동구", "seoul", "Seoul"],
    "experience": [
        *["3", "03", "3.0", " 7\n", "-2", "+1.5", "100", "0", "００", "nan"],
        *[
            "신입",
            "신입·경력",
            "신입·경력 2년",
            "경력 3~5년",
            "경력무관",
            "1" + "0" * 12,
        ],
    ],
    "employment_type": ["정규직", "미공개", "nan", " ", "인턴 (수습)"],
    "salary": [
        *[
            "3,000만원",
            "연봉 3000~4,500만원",
            "월급 250만원",
            "0만원",
            "1234567890만원",
            "협의",
        ],
        *["1~2~3만원", "3000 만원 또는 4000만원"],
    ],
    "deadline": [
        *[
            "2025-12-05",
            "2025-12-23T23:59",
            "2025.12.10",
            "2026-02-30",
            "2026-03-08",
            "2025-1-5",
        ],
        *["상시채용", "nan", "D-day", "12/14", "~ 12/14", " ", "접수마감"],
    ],
    "crawled_at": ["2025-12-19 09:30", "yesterday", "#1"],
}
TEXT_FRAGMENTS = [
    *[
        "SQL을",
        "mysql",
        "Python,",
        "C++",
        "R",
        "git.",
        "legit",
        "business",
        "settings",
        "전환율",
        "aaaa",
        "Node.js",
    ],
    *[
        "GA4",
        "및",
        "the",
        "The",
        "데이터",
        "분석",
        "대출",
        "größe",
        "🚀",
        "신입",
        "부장급",
        "경력 무관",
    ],
    *[
        "경력 05년 이상",
        f"경력{NBSP}3 ~{WIDE_SPACE}5년",
        "12년 이상 경력",
        "경력2년",
        "CONTRACT",
        "프리랜서",
        "정규 직",
    ],
    *['"인용"', '""', "\\", '\\"', "a,b", "\r\n", "\n", "\r", "\t", "가" * 210],
]
RULES = make_rule_rows(
    skill=["SQL", "MySQL", "Python", "C++", "A/B", "통계", "", "전환율"],
    skill_site1=["python", "SQL", "R"],
    title_exclude=["iOS", "Node.js", "", "시니어"],
    title_include=["분석가", "analyst", "BI ", "DA|"],
    region=["서울", "부산", ""],
    ui_label=["방금 본 공고", "Jump"],
    headhunter=["hr search"],
    source_industry=[("금융", "금융·보험"), ("IT", "IT·플랫폼·SaaS")],
    industry=[
        ("NGS", "헬스케어·바이오"),
        ("대출", "금융·보험"),
        ("ESS", "제조·모빌리티"),
        ("acme ", "교육"),
    ],
    capability=[
        ("aa", "Letters"),
        ("R", "Letters"),
        ("전환", "CRM"),
        ("전환율", "CRM"),
        ("", "Nothing"),
        ("🚀", "CRM"),
    ],
    stopword=["및", "the", "데이터"],
)
DATE_LABELS = [
    *[
        "",
        "채용시",
        "상시 채용",
        "오늘마감",
        "내일마감",
        "D-3",
        "D-day",
        "d-3",
        "D-99999999",
        "D-" + "9" * 30,
    ],
    *[
        "~01.07(수)",
        "~ 06.14",
        "~02.30",
        f"~{NBSP}12/28",
        "~3/4 ~5.6",
        "~012.0345",
        "~" + "9" * 20 + "/1",
    ],
]
SUMMARY_TEXTS = [
    *[
        None,
        "",
        f"{NBSP} ",
        " 정규직 ",
        "경력무관",
        "신입",
        "경력 03~5년",
        "서울 강남구",
        "부산 경력 연봉",
    ],
    *[
        "연봉 3,000~4,000만원",
        "면접 후 결정",
        "상시",
        "~01/15",
        "~ 12/30",
        "~13/45 마감",
    ],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table."""
    rng = Random(seed)
    return {
        "source_postings": [
            _random_posting(rng) | _random_arrival(rng, "landed_at") for _ in range(400)
        ],
        "posting_snapshots": _random_snapshots(rng),
        "market_postings": [_random_posting(rng) for _ in range(200)],
        "list_pages": _with_duplicates(
            rng, [_random_list_page(rng) for _ in range(90)]
        ),
        "site1_details": _with_duplicates(
            rng, [_random_site1_detail(rng) for _ in range(80)]
        ),
        "site3_details": _with_duplicates(
            rng, [_random_site3_detail(rng) for _ in range(120)]
        ),
        "source_files": [_random_source_file(rng) for _ in range(60)],
        "keyword_rules": RULES,
        "company_industries": [{"company": "Acme", "industry": "공공기관"}],
        "run_log": [
            {"run_date": RUN_DAYS[0], "run_time": "09:30"}
            | dict.fromkeys((*SITES, "total"), 1)
        ]
        * 2,
        "daily_history": [
            {
                "history_date": date(2025, 11, 26) + timedelta(days),
                "total_jobs": 5,
                "top_skills": text,
                "it_jobs": 2.0,
            }
            for days, text in enumerate(
                [
                    "{'B': 1, 'A, b': 12}",
                    "{}",
                    "{'SQL': 1",
                    None,
                    "{'': 3}",
                    "{'SQL': 9}",
                ]
            )
        ],
    }


def _random_value_or_missing(rng: Random, values: list):
    return rng.choice(values) if rng.random() < 0.85 else rng.choice([None, ""])


def _random_text(rng: Random) -> str | None:
    return _random_value_or_missing(
        rng, [" ".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 9)))]
    )


def _random_posting(rng: Random) -> dict:
    skills = rng.choices([*SKILLS, "", "미확인"], k=rng.choice([1, 1, 2, 2, 3, 4, 20]))
    return {
        name: _random_value_or_missing(rng, values) for name, values in VALUES.items()
    } | {
        "source": rng.choice(SITES),
        "url": _random_value_or_missing(
            rng, ["hot"] * 30 + [f"u{number}" for number in range(70)]
        ),
        "skills": rng.choice(
            [None, "", "nan", *[rng.choice([",", ", ", f" ,{NBSP}"]).join(skills)] * 5]
        ),
        "description": _random_text(rng),
    }


def _random_arrival(rng: Random, timestamp_column: str) -> dict:
    day = rng.choice(RUN_DAYS)
    delay = timedelta(
        days=rng.choice([0, 0, 0, 2]),
        minutes=rng.randint(0, 30),
        seconds=rng.choice([0, 59]),
    )
    return {"run_date": day, timestamp_column: datetime.combine(day, time(2)) + delay}


def _random_snapshots(rng: Random) -> list[dict]:
    rows = []
    for url in ["", "hot", *(f"u{number}" for number in range(40))]:
        posting = _random_posting(rng)
        for day in SNAPSHOT_DAYS:
            if rng.random() < 0.3:
                changed_column = rng.choice(POSTING_COLUMNS)
                posting = posting | {
                    changed_column: _random_posting(rng)[changed_column]
                }
            if rng.random() < 0.6:
                rows.append(posting | {"url": url, "snapshot_date": day})
    return rows


def _random_fetch(rng: Random) -> dict:
    status = rng.choice([200] * 12 + [None, 429, 503])
    return _random_arrival(rng, "fetched_at") | {
        "http_status": status,
        "posting_ref": str(rng.randint(1, 12)),
    }


def _with_duplicates(rng: Random, fetches: list[dict]) -> list[dict]:
    unique_rows = [
        fetch | {"fetch_id": fetch_id} for fetch_id, fetch in enumerate(fetches, 1)
    ]
    all_rows = unique_rows + rng.choices(unique_rows, k=10) + unique_rows[:1] * 40
    return rng.sample(all_rows, len(all_rows))


def _maybe_corrupt(rng: Random, body: str) -> str | None:
    corrupt_bodies = [
        None,
        "",
        " ",
        body[: len(body) // 2],
        f"{body}x",
        body * 2,
        f"[{body}]",
        "null",
        "<html>차단</html>",
    ]
    return rng.choice(corrupt_bodies) if rng.random() < 0.2 else body


def _drop_random_values(rng: Random, value):
    """Return the JSON value with random fields and elements set to null and random fields omitted."""
    if rng.random() < 0.06:
        return None
    if isinstance(value, dict):
        return {
            key: _drop_random_values(rng, child)
            for key, child in value.items()
            if rng.random() > 0.06
        }
    return (
        [_drop_random_values(rng, child) for child in value]
        if isinstance(value, list)
        else value
    )


def _random_json_body(rng: Random, document: dict) -> str | None:
    return _maybe_corrupt(
        rng,
        json.dumps(_drop_random_values(rng, document), ensure_ascii=rng.random() < 0.3),
    )


def _random_list_page(rng: Random) -> dict:
    site = rng.choice(SITES)
    items = range(rng.randint(0, 6))
    if site == "site2":
        body = _random_json_body(
            rng,
            {
                "count": "9",
                "innerHTML": "".join(_random_site2_card(rng) for _ in items),
            },
        )
    elif site == "site3":
        body = _random_value_or_missing(
            rng,
            [
                f"<html><body>{''.join(_random_site3_card(rng) for _ in items)}</body></html>"
            ],
        )
    else:
        body = _random_json_body(
            rng,
            {
                "data": [
                    (_random_site1_item if site == "site1" else _random_site4_item)(rng)
                    for _ in items
                ]
            },
        )
    return _random_fetch(rng) | {
        "source": site,
        "keyword": rng.choice("aA"),
        "page_no": rng.randint(1, 12),
        "body": body,
    }


def _random_address(rng: Random) -> dict:
    return rng.choice(
        [
            {},
            {"location": "", "district": None},
            {"location": f"{NBSP}서울", "district": "중구 "},
        ]
    )


def _random_site1_item(rng: Random) -> dict:
    return {
        "id": rng.randint(1, 12),
        "position": rng.choice(VALUES["title"]),
        "company": {"name": rng.choice(VALUES["company"])},
        "address": _random_address(rng),
        "due_time": _random_value_or_missing(rng, VALUES["deadline"]),
        "unknown": [{"deep": [1.5]}],
    }


def _random_site1_detail(rng: Random) -> dict:
    job = {
        "skill_tags": [
            {"title": _random_value_or_missing(rng, SKILLS)}
            for _ in range(rng.randint(0, 3))
        ],
        "company": {"industry_name": rng.choice(VALUES["industry"])},
        "detail": {
            section: _random_text(rng)
            for section in ("main_tasks", "requirements", "preferred_points")
        },
        "address": _random_address(rng),
        "annual_from": rng.randint(0, 3),
        "employment_type": rng.choice(
            ["regular", "contract", "intern", "freelance", "Regular", ""]
        ),
    }
    return _random_fetch(rng) | {"body": _random_json_body(rng, {"data": {"job": job}})}


def _random_site4_item(rng: Random) -> dict:
    return {
        "id": rng.randint(1, 12),
        "title": rng.choice(VALUES["title"]),
        "organization": {"name": rng.choice(VALUES["company"])},
        "industries": [
            {"name": _random_value_or_missing(rng, VALUES["industry"])}
            for _ in range(rng.randint(0, 2))
        ],
        "addresses": [
            {"address_level1": "서울 ", "address_level2": district}
            for district in rng.sample(["", "중구"], 2)
        ],
        "job_categories": [{"level1": "데이터", "level2": rng.choice(["", "분석"])}][
            : rng.randint(0, 3)
        ],
        "ends_at": _random_value_or_missing(rng, VALUES["deadline"]),
        **{
            f"{bound}_{field}": rng.randint(0, 3)
            for bound in ("min", "max")
            for field in ("experience", "salary")
        },
        **{
            section: _random_text(rng)
            for section in ("job_description", "qualifications")
        },
        "preferred_qualifications": rng.choice(["", "🚀" * 2000 + " 통계"]),
    }


def _random_highlighted_html(rng: Random, column: str) -> str:
    escaped = (
        html.escape(rng.choice(VALUES[column]))
        .replace(NBSP, "&nbsp;")
        .replace("|", "&#124;")
    )
    return escaped.replace("분석", " <b>분석</b><!-- <div> --> ") + rng.choice(
        ["", "\n", "&middot; <br> &amp;lt;"]
    )


def _join_random_subset(rng: Random, *parts: str) -> str:
    return "".join(part for part in parts if rng.random() < 0.85)


def _random_site2_card(rng: Random) -> str:
    conditions = rng.choices(
        [
            *[
                "<a>서울</a> <a> 중구</a>",
                "<a></a>",
                "<a>정규직</a>",
                "신입&middot;경력",
                "경력 <b>3</b>년",
                "학력 경력",
            ],
            *["인턴 경력", "파견직", "기타<span>계약직</span>"],
        ],
        k=rng.randint(0, 5),
    )
    title_attr = rng.choice(
        ["", ' title=" "', f" title='{html.escape(rng.choice(VALUES['title']))} > '"]
    )
    ref_attr = rng.choice(
        ["", 'data-value="0"', 'value=""', *[f'VALUE="{rng.randint(1, 12)}"'] * 6]
    )
    classes = rng.choice(
        ["item_recruit", "ad  item_recruit top", "item_recruit", "item_recruit_more"]
    )
    inner_html = _join_random_subset(
        rng,
        f'<div><h2 class="job_tit">{_join_random_subset(rng, f"<a{title_attr}>{_random_highlighted_html(rng, "title")}</a>")}</h2></div>',
        '<h2 class="job_tit"><a>분석가 둘째</a></h2>',
        f'<span class="date_note">x</span><span class="date"> {rng.choice(DATE_LABELS)}</span>',
        f'<div class="job_condition"><div></div>{"".join(f"<span>{text}</span>" for text in conditions)}</div>',
        f'<span>인턴</span><strong class="corp_name"><a>{_random_highlighted_html(rng, "company")}</a></strong>',
    )
    return f'<div {ref_attr} class="{classes}">{inner_html}</div><strong class="corp_name">광고</strong>'


def _random_site3_card(rng: Random) -> str:
    ref = rng.choice([*[str(rng.randint(1, 12))] * 8, "", "1x", "7#top", "１"])
    href = (
        rng.choice(["", "https://m.example"])
        + f"/Recruit/GI_Read/{ref}"
        + rng.choice(["", "?a=1&amp;b=2"])
    )
    inner_html = _join_random_subset(
        rng,
        rng.choice(
            [
                "",
                "",
                f'<a href="{href}"><img alt=""></a>',
                f'<div><a href="{href}">배너</a></div>',
            ]
        ),
        f'<span class="text-typo-b2-16">{rng.choice(["방금 본 공고 ", "Jump", "jump", NBSP])}</span>',
        f'<p><a href="{href}"><span class="x text-typo-b1-18">{_random_highlighted_html(rng, "title")}</span></a></p>',
        f'<div><span class="text-typo-b2-16 text-gray700">{_random_highlighted_html(rng, "company")}</span></div>',
    )
    return rng.choice(
        [
            *[f"<div><div>{inner_html}</div></div>"] * 9,
            f"<section>{inner_html}</section>",
        ]
    )


def _random_site3_detail(rng: Random) -> dict:
    spans = (
        rng.choices(SUMMARY_TEXTS, k=rng.randint(0, 10)) if rng.random() < 0.9 else None
    )
    return _random_fetch(rng) | {
        "spans": spans,
        "body_text": rng.choice([_random_text(rng)] * 5 + ["🚀" * 2000 + " A/B"]),
    }


def _random_source_file(rng: Random) -> dict:
    columns = rng.sample(
        [*POSTING_COLUMNS, "keyword", "title", "Title", ""], rng.randint(12, 17)
    )
    header = [
        rng.choice([*[name] * 12, f" {name}{NBSP}", f"{BOM}{name}"]) for name in columns
    ]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\r\n"]), quoting=quoting
    )
    writer.writerow(header)
    for _ in range(rng.randint(0, 8)):
        cells = [_random_posting(rng).get(name, "extra") for name in columns]
        writer.writerow(
            rng.choice(
                [*[cells] * 6, cells[:3], [*cells, ""], [*cells, "", "x"], [""], [" "]]
            )
        )
    csv_text = rng.choice(["", "", BOM, "\n"]) + buffer.getvalue()
    variants = [
        *[csv_text] * 12,
        csv_text.rstrip("\r\n"),
        f'{csv_text}"cut',
        None,
        "",
        f"{BOM}\r\n",
    ]
    return {
        "run_date": rng.choice(RUN_DAYS),
        "source": rng.choice(SITES),
        "csv_text": rng.choice(variants),
    }
