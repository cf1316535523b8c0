"""Candidate PII span extraction for a single text, and the labelers that vote on each span."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

PERSONAL, ABSTAIN, HARMLESS = 1, 0, -1

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "national_id", "iban", "birth_date", "address", "name")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_CAPITALISED_WORD_PATTERN = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}"
_NAME_PATTERN = re.compile(
    rf"{_CAPITALISED_WORD_PATTERN}(?: (?:[A-Z]\. |d[aeo]s? |v[ao]n )?{_CAPITALISED_WORD_PATTERN}){{1,3}}\b"
)
_OBFUSCATED_DOT_PATTERN = r" ?[\[({] ?(?:dot|DOT) ?[\])}] ?|\.| dot "
_OBFUSCATED_AT_PATTERN = re.compile(
    r"[\[({] ?(?:at|AT) ?[\])}] ?[\w-]{1,63}"
    + rf"(?:(?:{_OBFUSCATED_DOT_PATTERN})[\w-]{{1,63}}){{1,5}}"
)
_DATE_PATTERN = (
    "[0-9]{1,2}[./][0-9]{1,2}[./][12][0-9]{3}|[12][0-9]{3}-[0-9]{2}-[0-9]{2}"
)
_NUMERIC_PII_PATTERNS = {
    "phone": re.compile(
        r"(?<![\w.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,5}[ .-][0-9]{4}(?![\w-])"
    ),
    "ip": re.compile(r"(?<![\w:])[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{0,4}){2,7}(?![\w:])"),
    "national_id": re.compile(
        r"(?<![\w.-])[0-9]{3}(?:-[0-9]{2}-[0-9]{4}|\.[0-9]{3}\.[0-9]{3}-[0-9]{2})(?![\w-])"
    ),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    "birth_date": re.compile(rf"(?<![\w./-])(?:{_DATE_PATTERN})\b"),
    "address": re.compile(
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}\b"
    ),
}
_DIGIT_PATTERN = re.compile("[0-9]")
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 4

# Common given names in English, Spanish, Portuguese, French and German.
_GIVEN_NAMES = frozenset("""
    alice amanda ana andrew anna anne anthony antonio barbara bob brian carlos carmen carol charles christopher
    claire daniel david elena elizabeth emily emma francisco george hans helen isabel james jane jean jennifer
    jessica joão john jorge josé joseph juan julia karen kevin klaus laura linda lisa lucas luis manuel maria marie
    mary matthew michael miguel nancy nicolas olivia patricia paul pedro peter pierre richard robert sarah sophie
    stefan steven susan thomas ursula william
    """.split())

# Common family names in the same languages.
_FAMILY_NAMES = frozenset("""
    anderson becker bernard brown clark costa davis doe dubois dupont durand fernandez fischer garcia gonzalez
    harris hernandez jackson johnson jones lee lefebvre lewis lopez martin martinez meyer miller moore moreau
    müller oliveira pereira perez robinson rodriguez sanchez santos schmidt schneider silva smith souza taylor
    thompson wagner walker weber williams wilson
    """.split())

# Street name suffixes.
_STREET_WORDS = frozenset(
    "avenue ave boulevard blvd court drive dr lane ln place road rd square street st way".split()
)

# Words indicating that a capitalised phrase names a place, an organisation or another non-person entity.
_NON_PERSON_WORDS = frozenset("""
    all bank city commons company corporation county foundation general inc institute international lake license
    ltd national new north policy public reserved rights river school software south states street the united
    university version
    """.split())

# Context words that typically precede each kind of PII.
_POSITIVE_CUES = {
    "email": "contact email mail reach write",
    "ip": "address client host ip ipv logged login",
    "card": "amex card cartão carte credit debit karte mastercard tarjeta visa",
    "phone": "call cell contact fax mobile phone reach tel telefon telefone telephone teléfono téléphone",
    "national_id": "cpf security social ssn taxpayer",
    "iban": "account bank iban konto transfer",
    "birth_date": "birth birthday born dob geboren nacido nascido né née",
    "address": "address deliver live lives living resides ship",
    "name": "contact dear dr frau herr madame mr mrs ms name named patient prof señor señora signed sra",
}

# Context words that typically precede a number or name that is not PII.
_NEGATIVE_CUES = frozenset("""
    build chapter invoice isbn licensed model order part published release released serial sku tracking under version
    """.split())


class Span(NamedTuple):
    """A candidate span with end-exclusive code point offsets. A ``certain`` span is kept regardless of its score."""

    kind: str
    start: int
    end: int
    certain: bool


class Mention(NamedTuple):
    """Labeler input: a span, its text, and the lowercased words within, before and after it."""

    span: Span
    value: str
    words: list[str]
    before: list[str]
    after: list[str]


def find_candidate_spans(text: str) -> list[Span]:
    """Return all ``certain`` spans in the text, plus the other candidates that don't overlap them."""
    spans = [
        *_find_email_spans(text, _DOMAIN_PATTERN, True),
        *_find_email_spans(text, _OBFUSCATED_AT_PATTERN, False),
        *_find_name_spans(text),
    ]
    if _DIGIT_PATTERN.search(text):
        spans += _find_numeric_spans(text)
    if all(span.certain for span in spans):
        return spans
    certain_mask = bytearray(len(text))
    for span in spans:
        if span.certain:
            certain_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return [
        span
        for span in spans
        if span.certain or certain_mask.find(1, span.start, span.end) < 0
    ]


def build_mention(text: str, span: Span) -> Mention:
    def extract_words(start: int, end: int) -> list[str]:
        return _WORD_PATTERN.findall(text[max(start, 0) : end].lower())

    before = extract_words(span.start - _CONTEXT_CHARACTERS, span.start)[
        -_CONTEXT_WORDS:
    ]
    after = extract_words(span.end, span.end + _CONTEXT_CHARACTERS)[:_CONTEXT_WORDS]
    return Mention(
        span,
        text[span.start : span.end],
        extract_words(span.start, span.end),
        before,
        after,
    )


def extract_features(found: Mention) -> list[str]:
    """Extract kind, shape, word and context features, so the classifier can learn cues that no labeler covers."""
    kind = found.span.kind
    shape = re.sub(r"[^\W\d_]+", "a", _DIGIT_PATTERN.sub("9", found.value[:40]))
    context = [f"before {word}" for word in found.before[-2:]] + [
        f"after {word}" for word in found.after[:1]
    ]
    features = [
        f"shape {shape}",
        *context,
        *(f"has {word}" for word in found.words[:4]),
    ]
    return [kind, *(f"{kind} {feature}" for feature in features)]


def _label_strict_pattern(found: Mention) -> int:
    is_distinctive = found.span.kind in (
        "email",
        "national_id",
    ) or found.value.startswith("(")
    return PERSONAL if found.span.certain or is_distinctive else ABSTAIN


def _label_well_formed(found: Mention) -> int:
    validator = _VALIDATORS.get(found.span.kind)
    if validator is None:
        return ABSTAIN
    return PERSONAL if found.span.certain or validator(found.value) else HARMLESS


def _label_given_name(found: Mention) -> int:
    return (
        PERSONAL
        if found.span.kind == "name" and found.words[0] in _GIVEN_NAMES
        else ABSTAIN
    )


def _label_family_name(found: Mention) -> int:
    return (
        PERSONAL
        if found.span.kind == "name" and found.words[-1] in _FAMILY_NAMES
        else ABSTAIN
    )


def _label_street(found: Mention) -> int:
    if found.span.kind != "address":
        return ABSTAIN
    return HARMLESS if _STREET_WORDS.isdisjoint(found.words[1:]) else PERSONAL


def _label_non_person(found: Mention) -> int:
    return (
        HARMLESS
        if found.span.kind == "name" and not _NON_PERSON_WORDS.isdisjoint(found.words)
        else ABSTAIN
    )


def _label_positive_cue(found: Mention) -> int:
    return (
        PERSONAL
        if set(found.before).intersection(_POSITIVE_CUES[found.span.kind].split())
        else ABSTAIN
    )


def _label_negative_cue(found: Mention) -> int:
    return ABSTAIN if _NEGATIVE_CUES.isdisjoint(found.before[-2:]) else HARMLESS


def _label_missing_cue(found: Mention) -> int:
    """Vote against dates and capitalised phrases with no context cue or gazetteer match, since most are not PII."""
    has_evidence = (
        _label_positive_cue(found)
        or _label_given_name(found)
        or _label_family_name(found)
    )
    return (
        HARMLESS
        if found.span.kind in ("name", "birth_date") and not has_evidence
        else ABSTAIN
    )


LABELERS: dict[str, Callable[[Mention], int]] = {
    "regex: strict pattern": _label_strict_pattern,
    "regex: well formed": _label_well_formed,
    "gazetteer: given name": _label_given_name,
    "gazetteer: family name": _label_family_name,
    "gazetteer: street": _label_street,
    "gazetteer: thing": _label_non_person,
    "context: cue": _label_positive_cue,
    "context: counter cue": _label_negative_cue,
    "context: unannounced": _label_missing_cue,
}


def _find_email_spans(
    text: str, domain_pattern: re.Pattern, certain: bool
) -> Iterator[Span]:
    """Yield email address spans. Matching from the at sign avoids quadratic time on long runs of letters."""
    search_start = 0
    for match in domain_pattern.finditer(text):
        prefix = text[search_start : match.start()]
        prefix = prefix if certain else prefix.removesuffix(" ")
        local_start = len(prefix.rstrip(_LOCAL_PART_CHARS))
        if local_start < len(prefix):
            yield Span("email", search_start + local_start, match.end(), certain)
        search_start = match.end() if local_start < len(prefix) else match.start() + 1


def _find_name_spans(text: str) -> Iterator[Span]:
    """Yield spans of capitalised phrases, starting at the first known given name if at least two words remain."""
    for match in _NAME_PATTERN.finditer(text):
        leading_words = list(_WORD_PATTERN.finditer(match[0]))[:-1]
        name_offset = next(
            (word.start() for word in leading_words if word[0].lower() in _GIVEN_NAMES),
            0,
        )
        yield Span("name", match.start() + name_offset, match.end(), False)


def _find_numeric_spans(text: str) -> Iterator[Span]:
    for match in _IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield Span("ip", *match.span(), True)
    for match in _CARD_PATTERN.finditer(text):
        num_digits = len(_extract_digits(match[0]))
        if 13 <= num_digits <= 19:
            yield Span(
                "card", *match.span(), num_digits >= 14 and _passes_luhn(match[0])
            )
    for match in _PHONE_PATTERN.finditer(text):
        num_digits = len(_extract_digits(match[0]))
        if 8 <= num_digits <= 15:
            yield Span("phone", *match.span(), num_digits >= 10)
    for kind, pattern in _NUMERIC_PII_PATTERNS.items():
        yield from (
            Span(kind, *match.span(), False) for match in pattern.finditer(text)
        )


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in _DIGIT_PATTERN.findall(value)]


def _passes_luhn(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_national_id(value: str) -> bool:
    """Check for a US Social Security number in an issued range, or a Brazilian CPF with valid check digits."""
    digits = _extract_digits(value)
    if len(digits) == 9:
        return (
            value[:3] not in ("000", "666")
            and value[0] != "9"
            and value[4:6] != "00"
            and value[7:] != "0000"
        )
    check_digits = (
        sum(digit * (size + 1 - i) for i, digit in enumerate(digits[:size]))
        * 10
        % 11
        % 10
        for size in (9, 10)
    )
    return list(check_digits) == digits[9:]


def _is_ip(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": lambda value: value[-2:].isalpha(),
    "ip": _is_ip,
    "card": _passes_luhn,
    "phone": lambda value: 10 <= len(_extract_digits(value)) <= 11,
    "national_id": _is_national_id,
    "iban": _is_iban,
}
