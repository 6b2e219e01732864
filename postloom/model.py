"""The job posting schema and domain constants."""

# In priority order: deduplication keeps the posting from the site listed first.
SITES = ("site1", "site2", "site3", "site4")

# Value of the source column in report rows that aggregate over all sites.
ALL_SITES = "all"

# This site renders its descriptions as images, so its postings are evaluated by title only.
TITLE_ONLY_SITE = "site2"

# On this site employers tag skills themselves; on the others, skills are extracted by dictionary matching.
SITE_WITH_TAGS = "site1"

POSTING_COLUMNS = (
    "source",
    "company",
    "title",
    "industry",
    "location",
    "experience",
    "employment_type",
    "salary",
    "skills",
    "deadline",
    "url",
    "description",
    "crawled_at",
)

# Placeholders for values missing from a posting.
ALWAYS_OPEN = "상시채용"
UNDISCLOSED = "미공개"
SKILLS_UNKNOWN = "미확인"
PLACEHOLDERS = (ALWAYS_OPEN, UNDISCLOSED, SKILLS_UNKNOWN)
NAN_TEXT = "nan"

# Employment types.
REGULAR = "정규직"
FIXED_TERM = "계약직"
INTERN = "인턴"
FREELANCE = "프리랜서"
DISPATCHED = "파견직"

# Industries that rules and reports refer to by name.
FINANCE = "금융·보험"
COMMERCE = "이커머스·유통"
IT_PLATFORM = "IT·플랫폼·SaaS"
MEDIA = "미디어·콘텐츠"
HEALTH = "헬스케어·바이오"
EDUCATION = "교육"
AGENCY = "헤드헌팅"
OTHER_INDUSTRY = "기타"


def string_fields_ddl(names: tuple[str, ...]) -> str:
    """Return a DDL schema that declares each of ``names`` as a string column."""
    return ", ".join(f"{name} string" for name in names)


def count_fields_ddl(names: tuple[str, ...]) -> str:
    """Return a DDL schema that declares each of ``names`` as a bigint column."""
    return ", ".join(f"{name} bigint" for name in names)
