"""Brute-force reference implementations that compute the corpus operators' expected results per document."""

import hashlib
import re
import string
from collections import Counter
from collections.abc import Callable, Mapping

import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

Rules = Mapping[str, tuple[str, Callable[[re.Match], bool]]]


def _digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


SECRET_RULES: Rules = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_RULES: Rules = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(_digits(match)) <= 19 and _luhn(_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_digits(match)) <= 15,
    ),
}
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def find_rule_spans(text: str | None, rules: Rules) -> list[str]:
    matches = [
        (match.start(), rank, f"{rule_name}:{match.start()}:{match.end()}")
        for rank, (rule_name, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return [span for *_, span in sorted(matches)]


def summarize_spans(text: str | None, rules: Rules) -> tuple:
    spans = find_rule_spans(text, rules)
    counts = Counter(span.partition(":")[0] for span in spans)
    return (
        *(counts[rule_name] for rule_name in rules),
        hashlib.sha256(",".join(spans).encode()).hexdigest(),
    )


def compute_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def summarize_license_matches(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )
    phrases = [(phrase.split(), label) for phrase, label in LICENSE_PHRASES.items()]
    matches = [
        (n, label)
        for n in range(len(words))
        for terms, label in phrases
        if words[n : n + len(terms)] == terms
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def compute_simhash(text: str | None) -> int:
    words = _WORD.findall((text or "").translate(_LOWER))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1 if words else 0))
    ]
    bits = zip(
        *(
            f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}"
            for shingle in shingles
        )
    )
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(shingles)] for column in bits), 2
    )


def find_connected_components(
    fingerprints: Mapping[int, int], max_distance: int = 2
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    roots: dict[int, int] = {}
    for root in sorted(fingerprints):
        queue = [] if root in roots else [root]
        roots.setdefault(root, root)
        for node in queue:
            for candidate, fingerprint in fingerprints.items():
                if (
                    candidate not in roots
                    and (fingerprint ^ fingerprints[node]).bit_count() <= max_distance
                ):
                    roots[candidate] = root
                    queue.append(candidate)
    return roots
