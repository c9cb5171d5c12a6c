"""PII recognizers: regex patterns, context keywords, validators and gazetteers for each type of personal data."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    concat,
    conv,
    forall,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

# A check on a candidate's text: true for PII, false for non-PII, and null to abstain.
Test = Callable[[Column], Column]

# Common given names and family names in English, French, German and Spanish.
_GIVEN_NAMES = """
Alice Ana Andreas Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel David Elizabeth Emily Emma
Francisco George Hans Helen Isabel James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Karen Klaus
Laura Linda Lucas Luis Manuel Maria Marie Mark Mary María Michael Michel Monika Nathalie Nicolas Patricia Paul Peter
Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
_FAMILY_NAMES = """
Anderson Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer García González Hoffmann Jackson Johnson
Jones Lee Leroy López Martin Martínez Meyer Miller Moore Moreau Müller Petit Pérez Rodríguez Schmidt Schneider Smith
Sánchez Taylor Thompson Wagner Weber White Williams Wilson
""".split()
# Major personal email providers, and role-based mailboxes that do not identify an individual.
_MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud live mail orange outlook proton web yahoo".split()
)
_ROLE_MAILBOXES = (
    "admin contact info no-reply noreply postmaster sales support webmaster".split()
)
# Street suffixes that are rarely ambiguous after a number and a name.
_STREET_WORDS = "Avenue Ave Boulevard Blvd Lane Road Rd Street St".split()
# Prefixes of major card networks, country calling codes, and private or reserved IP ranges.
_CARD_ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|35|6011|62|65)"
_CALLING_CODES = r"^\+(1|7|2[07]|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-8])"
_PRIVATE_NETWORKS = (
    r"^(0|10|127|169\.254|172\.(1[6-9]|2[0-9]|3[01])|192\.168|22[4-9]|2[3-5][0-9])\."
)
# IBAN lengths for selected countries.
_IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "ES": 24,
    "FR": 27,
    "GB": 22,
    "IT": 27,
    "NL": 18,
}

# Keywords indicating that the following number or name is not PII.
NON_PII_KEYWORDS = "version|build|release|isbn|order|invoice|serial|sku|tracking|chapter|section|figure|model"


def _abstain(value: Column) -> Column:
    return lit(None).cast("boolean")


class PiiRecognizer(NamedTuple):
    """Recognizer for one PII type: a regex, context keywords (``cues``), a validator and a gazetteer check.

    If ``certain`` is set, candidates that pass ``is_valid`` are reported regardless of the classifier score.
    """

    kind: str
    pattern: str
    cues: str
    is_valid: Test = _abstain
    is_listed: Test = _abstain
    certain: bool = False


def make_vote(
    speaks_for: Column | bool = False, speaks_against: Column | bool = False
) -> Column:
    return when(lit(speaks_against), False).when(lit(speaks_for), True)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _extract_alphanumerics(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9A-Z]"), 0)


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _passes_luhn(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        weighted = digit.try_cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = aggregate(
        transform(reverse(_extract_alphanumerics(value)), apply_luhn_weight),
        lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = conv(char, 36, 10).cast("int")
        return (remainder * when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return aggregate(_extract_alphanumerics(rotated), lit(0), update_remainder) == 1


def _email_gazetteer_vote(value: Column) -> Column:
    local_part, domain = (lower(substring_index(value, "@", side)) for side in (1, -1))
    return make_vote(
        substring_index(domain, ".", 1).isin(_MAIL_PROVIDERS),
        local_part.isin(_ROLE_MAILBOXES),
    )


def _iban_gazetteer_vote(value: Column) -> Column:
    country_and_length = concat(
        left(value, lit(2)), size(_extract_alphanumerics(value))
    )
    return make_vote(
        country_and_length.isin(
            [f"{country}{length}" for country, length in _IBAN_LENGTHS.items()]
        )
    )


def _name_gazetteer_vote(value: Column) -> Column:
    has_given_name = substring_index(value, " ", 1).isin(_GIVEN_NAMES)
    has_family_name = substring_index(value, " ", -1).isin(_FAMILY_NAMES)
    return make_vote(
        has_given_name & has_family_name, ~has_given_name & ~has_family_name
    )


# Possessive quantifiers and anchoring at the start of a run keep matching linear-time and stack-safe on long texts.
PII_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "e-?mail|contact|write to|reach",
        lambda value: lit(True),
        _email_gazetteer_vote,
        certain=True,
    ),
    PiiRecognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        "ip|address|host|client|login",
        _is_valid_ipv4,
        lambda value: make_vote(speaks_against=value.rlike(_PRIVATE_NETWORKS)),
        certain=True,
    ),
    PiiRecognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        "card|visa|mastercard|amex|carte|karte|tarjeta",
        _passes_luhn,
        lambda value: value.rlike(_CARD_ISSUERS)
        & F.length(_extract_digits(value)).between(15, 16),
        certain=True,
    ),
    PiiRecognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "call|phone|tel|mobile|fax|telefon",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        lambda value: make_vote(
            value.rlike(_CALLING_CODES) & (F.length(_extract_digits(value)) >= 8)
        ),
        certain=True,
    ),
    PiiRecognizer(
        "phone",
        r"[(0-9](?<![0-9(+].)(?:(?<=\()[0-9]{3}\) ?|(?<!\()[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        "call|phone|tel|mobile|fax|telefon",
        lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
    ),
    PiiRecognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9])",
        "ssn|social security",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
    ),
    PiiRecognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        "iban|account|konto|compte|cuenta",
        _passes_mod_97,
        _iban_gazetteer_vote,
    ),
    PiiRecognizer(
        "street",
        r"[0-9](?<![0-9]{2})[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,3}",
        "address|lives? at|living at|ship to|resides at",
        is_listed=lambda value: arrays_overlap(split(value, " "), lit(_STREET_WORDS)),
    ),
    PiiRecognizer(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ \p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        "name|mrs?|ms|dr|prof|dear|signed|patient|herr|frau|madame|monsieur",
        is_listed=_name_gazetteer_vote,
    ),
)
