"""A seed dataset of labeled URLs, for teams that have no labeled data of their own yet.

All URLs are synthetic and use domains reserved for examples. Both classes share the same URL patterns
and filler words, so the blocked-topic keywords are the only signal that a model can learn.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from postloom.operators.frames import create_small_df

# Keywords typical of gambling, adult, pharmacy, advertising, fraud and piracy sites.
BLOCKED_WORDS = (
    "casino poker slots roulette jackpot betting bets bookmaker lottery blackjack gambling "
    "adult porn xxx escort erotic nude camgirls hookup fetish "
    "pills viagra cialis steroids noprescription "
    "ads adserver popunder tracker tracking clickbait spam linkfarm backlinks "
    "scam phishing getrich payday replica counterfeit "
    "warez torrent keygen cracked malware"
).split()

BENIGN_WORDS = (
    "news science history library museum university school health travel recipes garden weather sports music "
    "books journal research software docs wiki forum support manual guide review community city council "
    "finance market energy climate nature education language mathematics physics biology medicine law art "
    "design photo film theatre family home kitchen tools station nation northern southern the other thinking "
    "table stable window online daily weekly world open free best local public archive data cloud trade "
    "alphabet better address roads downloads essex analysis therapy spanish pillow results attraction action "
    "zeitung wissen reisen schule nachrichten cuisine voyage histoire noticias ciencia cultura salud"
).split()

_SUBDOMAINS = ("", "", "www.", "www.", "m.", "blog.", "shop.", "cdn.")
_DOMAINS = ("example.com", "example.net", "example.org", "example", "test")
_PATH_PREFIXES = ("", "", "/en", "/de", "/fr", "/es", "/page", "/category")
_PATH_SUFFIXES = ("", "/", ".html", ".php")


def generate_seed_labels(
    spark: SparkSession, size: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate ``size`` rows of ``url`` and ``blocked``. A third are blocked, with a keyword in the host or path."""
    rng = random.Random(seed)

    def generate_filler_word() -> str:
        """Return a benign word, or a synthetic one with a random suffix so that word endings carry no signal."""
        word = rng.choice(BENIGN_WORDS)
        return rng.choice(
            [word, word[:4] + rng.choice(BLOCKED_WORDS + BENIGN_WORDS)[3:][-4:]]
        )

    def generate_url(blocked: bool) -> str:
        host_words, path_words = (
            [generate_filler_word() for _ in range(rng.randint(min_words, 2))]
            for min_words in (1, 0)
        )
        if blocked:
            words = rng.choice([host_words, host_words, path_words or host_words])
            words[rng.randrange(len(words))] = rng.choice(BLOCKED_WORDS)
        host = f"{rng.choice(_SUBDOMAINS)}{rng.choice(['-', '']).join(host_words)}.{rng.choice(_DOMAINS)}"
        return f"https://{host}{rng.choice(_PATH_PREFIXES)}/{'-'.join(path_words) or rng.randrange(9999)}{rng.choice(_PATH_SUFFIXES)}"

    labels = [i % 3 == 0 for i in range(size)]
    return create_small_df(
        spark,
        ((generate_url(blocked), blocked) for blocked in labels),
        "url string, blocked boolean",
    )
