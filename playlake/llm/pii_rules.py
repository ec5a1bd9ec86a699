"""PII candidate detectors and the labeling functions that vote on their matches.

All patterns are possessive and anchored at the start of a character run, so they match in linear time without
growing the stack.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common given names, street suffixes, email providers, calling codes, card network prefixes and
# API key prefixes of well-known services.
GIVEN_NAMES = """
    Ahmed Alice Ana Andrea Anna Anne Antonio Carlos Carmen Charles Chen Claire Daniel David Elena Elizabeth
    Emily Emma Fatima Francisco Hans Isabel James Jane Jean Jennifer John Jose Joseph Juan Julia Karl Laura
    Linda Lucas Luis Manuel Maria Marie Mary Michael Mohammed Nicolas Olivia Patricia Paul Peter Pierre Priya
    Richard Robert Sarah Sofia Sophie Stefan Susan Thomas Ursula Wei William Wolfgang Yuki
""".split()
STREET_SUFFIXES = "Alley Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way".split()
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud mail outlook proton protonmail yahoo".split()
)
CALLING_CODES = (
    "1 7 20 27 31 32 33 34 39 41 43 44 46 48 49 52 55 61 81 82 86 91".split()
)
CARD_PREFIXES = "4 34 35 36 37 51 52 53 54 55 65 6011".split()
KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ ghs_ glpat- sk- sk_live_ xoxb- xoxp-".split()

_TITLES = "Dear Dr Frau Hello Herr Hi Madame Miss Monsieur Mr Mrs Ms Prof Señor Señora".split()
_NEGATIVE_CUES = "build checksum commit invoice isbn md5 order serial sha sha1 sha256 sku tracking version".split()

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|téléphone|teléfono"
_MAIL_CUES = "contact|e-?mail|mailto|write"
_CAPITALIZED = r"\p{Lu}\p{Ll}++"
_NOT_AFTER_TITLE = rf"(?<!\b(?:{'|'.join(_TITLES)}))"


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


class PiiDetector(NamedTuple):
    """Extracts matches of ``pattern`` as candidate spans of a given ``kind``, in texts prefiltered by ``hint``.

    ``form`` matches well-formed spans and ``listed`` matches gazetteer entries. ``cues`` are context keywords that
    precede such a span. Matches of a ``base`` detector that pass validation are reported regardless of the votes.
    """

    kind: str
    hint: str
    pattern: str
    cues: str
    form: str | None = None
    listed: str | None = None
    base: bool = False


DETECTORS = (
    PiiDetector(
        "email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=_MAIL_CUES,
        form=r"\.[A-Za-z]{2,}$",
        listed=rf"(?i)@{_regex_alternation(MAIL_PROVIDERS)}\.",
        base=True,
    ),
    PiiDetector(
        "ip",
        hint="[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address|client|host|ip|server",
        form=r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
        base=True,
    ),
    PiiDetector(
        "card",
        hint="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9]){12,}+",
        cues="amex|card|carte|karte|mastercard|tarjeta|visa",
        form=r"^[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        listed=f"^{_regex_alternation(CARD_PREFIXES)}",
        base=True,
    ),
    PiiDetector(
        "phone",
        hint="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        form=r"^\+[0-9]{1,3}(?:[\x20.-]\(?[0-9]{1,8}\)?){2,5}$",
        listed=rf"^\+{_regex_alternation(CALLING_CODES)}\b",
        base=True,
    ),
    PiiDetector(
        "phone",
        hint="[0-9]",
        pattern=r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{4}(?![\w-])",
        cues=_PHONE_CUES,
        form=r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$",
    ),
    PiiDetector(
        "email",
        hint=r"[\[(]at[\])]",
        pattern=r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        cues=_MAIL_CUES,
        form=r"\b[A-Za-z]{2,}$",
        listed=rf"(?i)\b{_regex_alternation(MAIL_PROVIDERS)}\b",
    ),
    PiiDetector(
        "ssn",
        hint="[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        cues="security|ssn|taxpayer",
        form=r"^(?!000|666|9)...-(?!00)..-(?!0000)",
    ),
    PiiDetector(
        "secret",
        hint="[0-9]",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        cues=r"\w*?(?:bearer|key|passwd|password|secret|token)",
        listed=f"^{_regex_alternation(KEY_PREFIXES)}",
    ),
    PiiDetector(
        "address",
        hint="[0-9]",
        pattern=rf"(?<![\w.-])[0-9]{{1,5}}+(?: {_CAPITALIZED}){{2,4}}+",
        cues="address|deliver|lives|resides|ship",
        listed=rf" {_regex_alternation(STREET_SUFFIXES)}\b",
    ),
    PiiDetector(
        "name",
        hint=" ",
        pattern=rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++{_NOT_AFTER_TITLE}(?: {_CAPITALIZED}{_NOT_AFTER_TITLE})++",
        cues="|".join([*_TITLES, "name", "regards", "signed", "sincerely"]),
        listed=rf"\b{_regex_alternation(GIVEN_NAMES)} ",
    ),
)

# Prior accuracy of each labeling function: the fraction of its votes assumed correct before seeing any data.
PRIOR_RELIABILITY = {
    "regex_form": 0.85,
    "regex_check": 0.95,
    "regex_monotony": 0.9,
    "gazetteer_listed": 0.75,
    "gazetteer_unlisted": 0.65,
    "context_cue": 0.9,
    "context_counter_cue": 0.9,
}


def passes_check(detector: PiiDetector, span_text: Column) -> Column:
    """Validate a span's value range, checksum or length, depending on its kind; return null if no check applies."""
    digits = F.regexp_replace(span_text, "[^0-9]", "")
    validators = {
        "ip": lambda: span_text.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": lambda: F.when(
            F.length(digits).between(14, 19), _passes_luhn(digits)
        ).otherwise(False),
        "phone": lambda: F.length(digits).between(10, 15),
    }
    return (
        validators[detector.kind]()
        if detector.base and detector.kind in validators
        else F.lit(None).cast("boolean")
    )


def votes(
    detector: PiiDetector, span_text: Column, left_context: Column, is_valid: Column
) -> Column:
    """Return the labeling function votes in ``PRIOR_RELIABILITY`` order: 1 (PII), -1 (not PII) or 0 (abstain)."""

    def matches(pattern: str | None) -> Column:
        return span_text.rlike(pattern) if pattern else F.lit(None).cast("boolean")

    def has_context_cue(cues: str) -> Column:
        return left_context.rlike(rf"(?iU)\b(?:{cues})\b(?:\W+\w+){{0,2}}\W*$")

    # Gazetteers are incomplete, so a miss only counts as a negative vote when there is no context cue.
    unlisted = (
        ~matches(detector.listed)
        & ~has_context_cue(detector.cues)
        & F.lit(detector.kind != "email")
    )
    votes_by_labeler = {
        "regex_form": F.when(matches(detector.form), 1),
        "regex_check": F.when(is_valid, 1).when(~is_valid, -1),
        "regex_monotony": F.when(
            matches(r"^(?:(\S++) \1\b|\W*+([0-9])(?:\W*+\2)++$)"), -1
        ),
        "gazetteer_listed": F.when(matches(detector.listed), 1),
        "gazetteer_unlisted": F.when(unlisted, -1),
        "context_cue": F.when(has_context_cue(detector.cues), 1),
        "context_counter_cue": F.when(has_context_cue("|".join(_NEGATIVE_CUES)), -1),
    }
    return F.array(
        *(votes_by_labeler[labeler].otherwise(0) for labeler in PRIOR_RELIABILITY)
    )


def traits(span_text: Column, left_context: Column) -> Column:
    """Return the binary features the classifier uses in addition to a span's kind and votes."""
    flags = (
        F.length(span_text) >= 24,
        span_text.rlike(r"[\x20().-]"),
        left_context.rlike(r"""[:=]["'\s]*$"""),
        left_context.rlike(r"(?:^|[.!?\n])\s*$"),
    )
    return F.array(*(flag.cast("int") for flag in flags))


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), to_luhn_value),
            F.lit(0),
            lambda a, b: a + b,
        )
        % 10
        == 0
    )
