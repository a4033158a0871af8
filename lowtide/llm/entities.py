"""Detection of personally identifiable information (PII) and secrets in text.

Each mention has an entity type and a normalized value, so that different spellings of the same entity can be matched.
"""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from lowtide.llm.names import GENDER_BY_NAME, INTRODUCTIONS, REPORTING_VERBS, TITLES

# Public prefixes of well-known access key formats and of JSON Web Tokens.
KEY_PREFIX = regex.compile(r"AKIA|ASIA|AIza|gh[opsu]_|xox[abp]-|sk_live_|sk-|eyJ")


# Country calling codes are prefix-free. The ones listed here have one or two digits; all others have three.
_COUNTRY_CODE = regex.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
)


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    value: str


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of 10 for a valid card number."""
    return sum(
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _normalize_card(text: str) -> str | None:
    """Return the digits of a card number, or None if it is invalid.

    16-digit numbers are accepted even if they fail the Luhn check, since a mistyped number still leaks most digits.
    """
    digits = _extract_digits(text)
    return (
        digits
        if len(digits) == 16 or digits[0] in "3456" and luhn_sum(digits) % 10 == 0
        else None
    )


def _normalize_iban(text: str) -> str | None:
    iban = text.replace(" ", "")
    return iban if iban_remainder(iban) == 1 else None


def _normalize_phone(text: str) -> str | None:
    """Return the full national number, so that numbers match with or without a country code."""
    digits = _extract_digits(text)
    national_number = (
        digits[_COUNTRY_CODE.match(digits).end() :] if text.startswith("+") else digits
    )
    return national_number if len(national_number) >= 7 and len(digits) <= 15 else None


def _normalize_ipv4(text: str) -> str | None:
    return text if all(int(octet) < 256 for octet in text.split(".")) else None


def _normalize_ipv6(text: str) -> str | None:
    try:
        address = ipaddress.IPv6Address(text)
    except ValueError:
        return None
    return (
        address.compressed
        if sum(map(bool, text.split(":"))) >= 3 and not address.ipv4_mapped
        else None
    )


def _normalize_secret(text: str) -> str | None:
    """Return the text only if it contains a digit, to avoid flagging words or identifiers after ``password =``."""
    return text if any(map(str.isdigit, text)) else None


class _Detector(NamedTuple):
    kind: str
    # ``hint`` is a cheap RE2 prefilter, and ``pattern`` only runs on texts that pass it. ``canonical`` returns the
    # normalized value of a match, or None if the match is invalid.
    hint: str
    pattern: regex.Pattern
    canonical: Callable[[str], str | None]


_SECRET_NAME = r"(?i:token|secret|passw(?:or)?d|(?:api|access|private|secret)[_-]?key)[\"']? ?[=:] ?[\"']?|Bearer "
_ALONE = r"(?<![0-9A-Za-z])(?<![0-9][.-])"
_ENDS = r"(?![0-9A-Za-z]|[.-][0-9])"

# In priority order: when matches overlap, the earlier detector takes precedence.
_DETECTORS = [
    _Detector(kind, prefilter, regex.compile(pattern), normalize)
    for kind, prefilter, pattern, normalize in (
        (
            "secret",
            "PRIVATE KEY-",
            r"PRIVATE KEY-----\s*+\K(?:[A-Za-z0-9+/=]++\s*+)++(?=-----END)",
            _normalize_secret,
        ),
        (
            "secret",
            _SECRET_NAME,
            rf"(?:{_SECRET_NAME})(?<=([\"']))\K(?:\\.|(?!\1).){{6,}}+(?=\1)",
            str,
        ),
        (
            "secret",
            _SECRET_NAME,
            rf"(?:{_SECRET_NAME})\K[^\s\"'()<>]{{7,}}[^\s\"'()<>.,;:!?]",
            _normalize_secret,
        ),
        (
            "email",
            "@",
            r"(?<![\w.%+-])[.%+-]*+\K[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,}",
            str.lower,
        ),
        (
            "secret",
            KEY_PREFIX.pattern,
            rf"\b(?:{KEY_PREFIX.pattern})[\w-]{{16,}}+(?:\.[\w-]{{16,}}+)*+",
            str,
        ),
        (
            "iban",
            r"[A-Z]{2}\d\d",
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
            _normalize_iban,
        ),
        (
            "ipv4",
            r"\d\.\d+\.\d+\.\d",
            rf"{_ALONE}[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}}(?![0-9]|\.[0-9])",
            _normalize_ipv4,
        ),
        (
            "ipv6",
            r":[[:xdigit:]]*:",
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
            _normalize_ipv6,
        ),
        (
            "national_id",
            r"\d-\d\d-\d",
            rf"{_ALONE}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_ENDS}",
            _extract_digits,
        ),
        (
            "card",
            r"\d{4}[ -]?\d{4}",
            rf"{_ALONE}(?<!\+)(?:[0-9]{{13,19}}|[0-9]{{4}}([ -])(?:[0-9]{{4}}\1[0-9]{{4}}\1[0-9]{{4}}"
            rf"|[0-9]{{6}}\1[0-9]{{5}})){_ENDS}",
            _normalize_card,
        ),
        (
            "phone",
            r"\d{3}[ .-]\d{4}",
            rf"{_ALONE}(?:\+[0-9]{{1,3}}[\s.-]?)?(?:\([0-9]{{3}}\)\s?|[0-9]{{3}}[ .-])"
            rf"[0-9]{{3}}[ .-][0-9]{{4}}{_ENDS}",
            _normalize_phone,
        ),
        (
            "phone",
            r"\+\d",
            rf"{_ALONE}\+[0-9](?:[ .-]?\(?[0-9]\)?){{7,14}}{_ENDS}",
            _normalize_phone,
        ),
    )
]
# No detector can match unless the text contains one of these.
_DETECTOR_PREFILTER = r"[0-9@:=_-]|AKIA|ASIA|AIza|eyJ"

_NAME = r"\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]++)*+(?<=[\p{L}\p{M}]{2})"
_TITLE = "|".join(TITLES)
_GIVEN_NAME = "|".join(
    spelling for name in GENDER_BY_NAME for spelling in (name.title(), name.upper())
)
_PARTICLE = "(?:(?:de|del|van|von) )?"
_INTRODUCTION, _REPORT = ("|".join(words) for words in (INTRODUCTIONS, REPORTING_VERBS))
_NAME_PREFILTER = rf"(?:{_GIVEN_NAME}|{_TITLE}|{_INTRODUCTION})\.? {_PARTICLE}\p{{Lu}}| (?:{_REPORT})\b|[<(][\w.+-]+@"
_FAMILY_NAME = rf"(?:\p{{Lu}}\. )?{_PARTICLE}(?!(?:{_TITLE})\b)(?P<family>{_NAME})"
# A name inferred from context alone must be two title-case words.
_TITLE_CASE_START = r"\p{Lu}\p{Ll}"
_UNLISTED_GIVEN_NAME = rf"(?<!\w['’-])(?={_TITLE_CASE_START})(?!(?:{_TITLE}|The)\b)(?P<given>{_NAME}) (?={_PARTICLE}{_TITLE_CASE_START})"
_PERSON = regex.compile(
    rf"\b(?:(?P<title>{_TITLE})\.? (?:(?:Dr|Prof)\.? )*+(?:(?P<given>{_NAME}) )?"
    rf"|(?P<given>{_GIVEN_NAME}) "
    rf"|(?:{_INTRODUCTION}) {_UNLISTED_GIVEN_NAME}"
    rf"|{_UNLISTED_GIVEN_NAME}(?={_NAME}(?: (?:{_REPORT})\b| [<(][\w.+-]++@)))"
    rf"(?:(?P<given>{_GIVEN_NAME}) ){{0,2}}{_FAMILY_NAME}(?: {_FAMILY_NAME})*\b"
)
CAPITALISED_WORD = regex.compile(rf"\b{_NAME}\b")


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, Mention]]:
    """Yield ``(row index, mention)`` for each detected entity. Spans use character offsets and never overlap."""
    may_have_patterns, may_have_names = (
        _matches_prefilter(texts, prefilter)
        for prefilter in (_DETECTOR_PREFILTER, _NAME_PREFILTER)
    )
    candidate_rows = np.flatnonzero(may_have_patterns | may_have_names)
    candidate_texts = texts.take(candidate_rows)
    detector_masks = [
        _matches_prefilter(candidate_texts, detector.hint) for detector in _DETECTORS
    ]
    for index, (row, text) in enumerate(
        zip(candidate_rows.tolist(), candidate_texts.to_pylist())
    ):
        detectors = [
            detector
            for detector, mask in zip(_DETECTORS, detector_masks)
            if mask[index]
        ]
        covered = bytearray(len(text))
        for mention in (
            *_find_pattern_mentions(text, detectors),
            *(_find_person_mentions(text) if may_have_names[row] else ()),
        ):
            if not any(covered[mention.start : mention.end]):
                covered[mention.start : mention.end] = b"\1" * (
                    mention.end - mention.start
                )
                yield row, mention


def _matches_prefilter(texts: pa.Array, prefilter: str) -> np.ndarray:
    return pc.match_substring_regex(texts, prefilter).to_numpy(zero_copy_only=False)


def _find_pattern_mentions(text: str, detectors: list[_Detector]) -> Iterator[Mention]:
    for detector in detectors:
        for match in detector.pattern.finditer(text):
            if value := detector.canonical(match[0]):
                yield Mention(*match.span(), detector.kind, value)


def _find_person_mentions(text: str) -> Iterator[Mention]:
    """Detect names by known given name, title or context, and yield each capitalized occurrence of their parts."""
    kind_by_name = {}
    for person in _PERSON.finditer(text):
        for given_name in map(str.lower, person.captures("given")):
            if kind_by_name.get(given_name, "given_name") == "given_name":
                kind_by_name[given_name] = (
                    f"{GENDER_BY_NAME.get(given_name) or TITLES.get(person['title']) or 'given'}_name"
                )
        for family_name in person.captures("family"):
            kind_by_name.setdefault(family_name.lower(), "family_name")
    for word in CAPITALISED_WORD.finditer(text) if kind_by_name else ():
        if (name := word[0].lower()) in kind_by_name:
            yield Mention(*word.span(), kind_by_name[name], name)
