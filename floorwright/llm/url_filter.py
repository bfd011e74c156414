"""Classify URLs using explicit allow/block rules and weighted keyword matching."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from floorwright.llm.columns import pack_rows, unpack_with_fields

ALLOW, BLOCK = "allow", "block"

# Terms that are enough on their own to flag a site as adult content, gambling, drug spam or link spam.
STRICT_TERMS = (
    "casino",
    "cialis",
    "hentai",
    "link farm",
    "porn",
    "porno",
    "spam farm",
    "viagra",
    "warez",
    "xxx",
)

# Weights for terms that are common on such sites but also appear on legitimate ones.
SOFT_TERMS = {
    "ads": 1.0,
    "adult": 1.5,
    "bet": 1.0,
    "bets": 1.5,
    "betting": 1.5,
    "bonus": 1.0,
    "cams": 1.0,
    "cheap": 1.0,
    "crack": 1.0,
    "escort": 1.5,
    "free": 0.5,
    "hot": 0.5,
    "jackpot": 1.5,
    "keygen": 1.5,
    "loans": 1.0,
    "nude": 1.5,
    "payday": 1.0,
    "pharmacy": 1.0,
    "pills": 1.5,
    "poker": 1.0,
    "sex": 1.5,
    "slots": 1.5,
    "spam": 1.0,
    "track": 1.0,
    "win": 0.5,
}

_HOST_AND_PATH = re.compile(r"://([^/?#]*)([^?#]*)")
_NOT_LETTERS = re.compile(r"[\W\d_]+")

_VERDICT_TYPE = pa.struct(
    {
        "host": pa.string(),
        "path": pa.string(),
        "rule": pa.string(),
        "verdict": pa.string(),
        "strict_hits": pa.list_(pa.string()),
        "soft_hits": pa.list_(pa.string()),
        "soft_weight": pa.float64(),
    }
)


@dataclass(frozen=True)
class UrlPolicy:
    """The rules, terms and thresholds that determine which URLs are blocked.

    Attributes:
        rules: Maps a host and path prefix, such as ``example.org/shop/``, to `ALLOW` or `BLOCK`. A rule matches URLs
            on its host or any subdomain whose path starts with the prefix. The longest matching rule applies, with
            ties broken by the longer host. Terms affect the verdict only when no rule matches.
        strict_terms: Terms that block a URL on a single match.
        soft_terms: Term weights. A URL is blocked if it matches at least ``min_soft_terms`` distinct terms with a
            total weight of at least ``min_soft_weight``.
    """

    rules: Mapping[str, str] = field(default_factory=dict)
    strict_terms: tuple[str, ...] = STRICT_TERMS
    soft_terms: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0

    def __post_init__(self) -> None:
        for rule, verdict in self.rules.items():
            if "/" not in rule or verdict not in (ALLOW, BLOCK):
                raise ValueError(
                    f"A rule must map host/path to {ALLOW} or {BLOCK}, unlike {rule}: {verdict}"
                )


def judge_urls(pages: DataFrame, policy: UrlPolicy = UrlPolicy()) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked, without a shuffle.

    Adds ``host`` (after the first ``://``, ASCII-lowercased), ``path``, the applied ``rule`` if any, the ``verdict``,
    and the term match details: ``strict_hits``, ``soft_hits`` and ``soft_weight``.

    Terms are matched case-insensitively against the full percent-decoded URL and count once per URL. A match must be
    delimited by non-letters, so ``sex`` doesn't match ``essex``. A space in a term matches any run of non-letters.

    A URL that is null or lacks ``://`` gets an empty host and path. Null and empty URLs are allowed. Rows are
    classified independently, so duplicate rows get the same result.
    """

    @F.arrow_udf(from_arrow_type(_VERDICT_TYPE))
    def classify_urls(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _UrlMatcher(policy)
        for urls in batches:
            yield pa.array(
                [matcher(url or b"") for url in urls.to_pylist()], _VERDICT_TYPE
            )

    return unpack_with_fields(
        pack_rows(pages, url=F.col("url").cast("binary")), classify_urls("url")
    )


class _UrlMatcher:
    """A compiled `UrlPolicy`. Matching cost depends on the URL, not on the number of terms or hosts."""

    def __init__(self, policy: UrlPolicy):
        self._policy = policy
        self._strict_terms = set(policy.strict_terms)
        self._rules_by_host: dict[str, list[tuple[str, str]]] = {}
        for rule in policy.rules:
            host, _, path = rule.partition("/")
            self._rules_by_host.setdefault(_lower_ascii(host), []).append(
                (rule, f"/{path}")
            )
        self._most_labels = max(
            (host.count(".") + 1 for host in self._rules_by_host), default=0
        )
        self._automaton = ahocorasick.Automaton()
        for term in (*policy.soft_terms, *policy.strict_terms):
            self._automaton.add_word(_normalize_for_term_match(term), term)
        self._automaton.make_automaton()

    def __call__(self, url_bytes: bytes) -> tuple:
        policy = self._policy
        url = url_bytes.decode(errors="replace")
        parts = _HOST_AND_PATH.search(url)
        host, path = (_lower_ascii(parts[1]), parts[2]) if parts else ("", "")
        hits = self._terms_in(url)
        strict_hits = [term for term in hits if term in self._strict_terms]
        soft_hits = [term for term in hits if term not in self._strict_terms]
        weight = float(sum(policy.soft_terms[term] for term in soft_hits))
        is_flagged = strict_hits or (
            len(soft_hits) >= policy.min_soft_terms and weight >= policy.min_soft_weight
        )
        rule = self._longest_rule(host, path)
        return (
            host,
            path,
            rule,
            policy.rules.get(rule, BLOCK if is_flagged else ALLOW),
            strict_hits,
            soft_hits,
            weight,
        )

    def _terms_in(self, url: str) -> list[str]:
        if not len(self._automaton):
            return []
        return sorted(
            {
                term
                for _, term in self._automaton.iter(
                    _normalize_for_term_match(unquote(url))
                )
            }
        )

    def _longest_rule(self, host: str, path: str) -> str | None:
        labels = host.rsplit(".", self._most_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        candidates = (
            entry for domain in domains for entry in self._rules_by_host.get(domain, ())
        )
        return max(
            (rule for rule, prefix in candidates if path.startswith(prefix)),
            key=len,
            default=None,
        )


def _lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def _normalize_for_term_match(text: str) -> str:
    """Lowercase, pad with spaces and collapse non-letter runs to one space, so terms match only on word boundaries."""
    return _NOT_LETTERS.sub(" ", f" {text.lower()} ")
