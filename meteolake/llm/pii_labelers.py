"""PII entity types and the labeling functions that vote on each candidate span.

A vote is 1 for PII, -1 for non-PII, and 0 to abstain. All regexes run in linear time and without
recursion, so no input can stall a task or cause a stack overflow.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELERS = ("format", "checksum", "gazetteer", "left_context", "right_context")
CONTEXT_CHARS = 40

# Gazetteers: small lists of common names, providers and public numbering prefixes.
_GIVEN_NAMES = """james john robert michael william david richard joseph thomas charles daniel paul
    mark george peter mary patricia jennifer linda elizabeth barbara susan jessica sarah karen emma
    laura anna alice jane hans klaus stefan jürgen ursula sabine jean pierre michel philippe marie
    nathalie sophie antonio manuel josé juan carlos javier maría carmen isabel lucía"""
_SURNAMES = """smith johnson williams brown jones miller davis wilson taylor müller schmidt
    schneider fischer weber martin bernard dubois durand garcía rodríguez gonzález fernández
    lópez martínez"""
_IMPERSONAL_WORDS = """the a an of in on and this that license licence public general commons
    university company street avenue road united new north south east west san der die das le la
    les el los las"""
_MAIL_PROVIDERS = (
    "gmail googlemail outlook hotmail live yahoo icloud proton protonmail gmx aol"
)
_ROLE_MAILBOXES = "info support sales admin noreply no-reply postmaster webmaster abuse"
_CALLING_CODES = "1 33 34 39 44 49 52 55 61 81 86 91"
_TOLL_FREE_AREAS = "800 833 844 855 866 877 888"
_CARD_ISSUERS = "4 51 52 53 54 55 34 37 6011 65"
_IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT NL NO PL PT SE"
_KEY_PREFIXES = "AKIA ASIA AIza ghp_ gho_ xoxb- xoxp- sk_live_ sk-"

# Context words that indicate either a person or a non-identifying number.
_NAME_CUES = (
    "mr mrs ms dr prof dear name contact herr frau madame monsieur señor señora"
)
_SPEECH_VERBS = "said says wrote writes asked replied"
_IMPERSONAL_CUES = (
    "version release build isbn order invoice serial commit checksum sha1 sha256 md5"
)
_UNITS = "bytes kb mb gb km kg ms usd eur views items"

_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_NUMBER_BOUNDARY_PATTERN = r"(?<![\w+.-])"
_NEVER_MATCH_PATTERN = "(?!)"


def _alternation_pattern(words: str) -> str:
    return f"(?iu:{'|'.join(words.split())})"


def _digit_count_pattern(min_digits: int, max_digits: int) -> str:
    return rf"\A(?:[^0-9]*+[0-9]){{{min_digits},{max_digits}}}\z"


def _passes_luhn(span: Column) -> Column:
    digits = F.regexp_extract_all(F.reverse(span), F.lit("[0-9]"), 0).cast("array<int>")
    terms = F.transform(digits, lambda digit, index: digit * (1 + index % 2))
    digit_sums = F.transform(
        terms, lambda term: F.when(term > 9, term - 9).otherwise(term)
    )
    return (
        F.aggregate(digit_sums, F.lit(0), lambda total, term: (total + term) % 10) == 0
    )


def _passes_mod_97(span: Column) -> Column:
    rotated = F.concat(F.substr(span, F.lit(5)), F.left(span, F.lit(4)))
    characters = F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0)
    values = F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(values, F.lit(0), update_remainder) == 1


@dataclass(frozen=True)
class EntityType:
    """Extraction and labeling rules for one PII type. All checks except `checksum` use regexes.

    `candidates` is applied only to texts that match `trigger`. `well_formed` and `malformed` check
    the format, `known` and `harmless` are positive and negative gazetteer matches, and `cues` are
    left-context keywords. If `certain` is set, a span is reported if and only if it is well formed
    and does not fail a checksum.
    """

    name: str
    candidates: str
    cues: str
    trigger: str = "[0-9]"
    well_formed: str = _NEVER_MATCH_PATTERN
    malformed: str = _NEVER_MATCH_PATTERN
    checksum: Callable[[Column], Column] | None = None
    known: str = _NEVER_MATCH_PATTERN
    harmless: str = _NEVER_MATCH_PATTERN
    certain: bool = False


ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="email e-mail mail contact write correo courriel",
        trigger="@",
        well_formed="",
        known=rf"@{_alternation_pattern(_MAIL_PROVIDERS)}\.",
        harmless=rf"\A{_alternation_pattern(_ROLE_MAILBOXES)}@",
        certain=True,
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="ip address host client login",
        well_formed=rf"\A(?:{_OCTET_PATTERN}\.){{3}}+{_OCTET_PATTERN}\z",
        malformed="",
        harmless=r"\A(?:0|10|127|192\.168|255)\.",
        certain=True,
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cues="card visa mastercard credit debit karte carte tarjeta",
        well_formed=_digit_count_pattern(16, 19),
        malformed="",
        checksum=_passes_luhn,
        known=rf"\A{_alternation_pattern(_CARD_ISSUERS)}.{{12}}",
        certain=True,
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues="phone tel call mobile fax telefon téléphone teléfono",
        well_formed=_digit_count_pattern(8, 15),
        malformed="",
        known=rf"\A\+{_alternation_pattern(_CALLING_CODES)}",
        certain=True,
    ),
    EntityType(
        "local_phone",
        _NUMBER_BOUNDARY_PATTERN
        + r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{3,4}\b",
        cues="phone tel call mobile fax telefon téléphone teléfono",
        well_formed=r"\A(?:\([2-9]..\) ?|[2-9]..-)[2-9]..-....\z",
        harmless=rf"\A\(?{_alternation_pattern(_TOLL_FREE_AREAS)}",
    ),
    EntityType(
        "national_id",
        _NUMBER_BOUNDARY_PATTERN + r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        cues="ssn security taxpayer",
        well_formed=r"\A(?!000|666|9)...-(?!00)..-(?!0000)",
        malformed="",
    ),
    EntityType(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        cues="iban account bank konto compte cuenta",
        well_formed=r"\A(?: ?\w){15,34}\z",
        malformed="",
        checksum=_passes_mod_97,
        known=rf"\A{_alternation_pattern(_IBAN_COUNTRIES)}",
    ),
    EntityType(
        "account_number",
        _NUMBER_BOUNDARY_PATTERN + r"[0-9]{9,19}\b",
        cues="account card passport customer konto compte cuenta",
        well_formed=r"\A(?!(.)\1++\z)[0-9]{15,16}\z",
        malformed=r"\A(.)\1++\z|0{6}\z",
        known=rf"\A{_alternation_pattern(_CARD_ISSUERS)}.{{12}}",
    ),
    EntityType(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        cues="token key secret password bearer apikey",
        well_formed=r"\A(?:\p{XDigit}{32,}+|(?=[^a-z]*+[a-z])(?=[^A-Z]*+[A-Z])\w++)\z",
        malformed=r"[a-z]{3}-[a-z]{3}",
        known=rf"\A{_alternation_pattern(_KEY_PREFIXES)}",
    ),
    EntityType(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_alternation_pattern(_NAME_CUES)} )\p{{Lu}}\p{{Ll}}++"
        r"(?: \p{Lu}\p{Ll}++)++",
        cues=_NAME_CUES,
        trigger="",
        malformed=r"\A(\S++) \1\b|\A(?:\S++ ){4}",
        known=rf"\A{_alternation_pattern(_GIVEN_NAMES)} | {_alternation_pattern(_SURNAMES)}\z",
        harmless=rf"(?:\A| ){_alternation_pattern(_IMPERSONAL_WORDS)}(?: |\z)",
    ),
)


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_positive, 1).when(is_negative, -1).otherwise(0)


def apply_labelers(
    entity_type: EntityType, span: Column, left_context: Column, right_context: Column
) -> Column:
    """Return the votes on a candidate span and its surrounding context, in `LABELERS` order."""

    def preceded_by(words: str) -> Column:
        return left_context.rlike(
            rf"(?<!\p{{L}}){_alternation_pattern(words)}(?:\W++\w++){{0,2}}\W*+\z"
        )

    def followed_by(words: str) -> Column:
        return right_context.rlike(rf"\A,? ?{_alternation_pattern(words)}(?!\p{{L}})")

    well_formed = span.rlike(entity_type.well_formed)
    passes_checksum = F.when(
        well_formed, entity_type.checksum(span) if entity_type.checksum else None
    ).cast("boolean")
    return F.array(
        _vote(well_formed, span.rlike(entity_type.malformed)),
        _vote(passes_checksum, ~passes_checksum),
        _vote(span.rlike(entity_type.known), span.rlike(entity_type.harmless)),
        _vote(preceded_by(entity_type.cues), preceded_by(_IMPERSONAL_CUES)),
        _vote(followed_by(_SPEECH_VERBS), followed_by(_UNITS)),
    )
