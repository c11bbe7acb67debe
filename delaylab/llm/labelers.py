"""PII type definitions: patterns that find candidate spans, and labeling functions that vote on them.

Every pattern runs in linear time and without recursion, so long runs of digits or letters are safe.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase gazetteers: common English, German, French and Spanish names, and address components.
GIVEN_NAMES = """
    alice amanda andrea andreas andrew angela anna anthony antonio barbara brian carlos carmen catherine charles
    christopher claire daniel david elizabeth emily emma francisco françois george hans isabel jacques james jane
    javier jean jennifer jessica john jorge josé joseph juan julia jürgen karen kevin klaus laura linda lisa lucía
    manuel margaret maría maria marie mary matthew michael michel miguel monika nancy nathalie olivia patricia paul
    peter philippe pierre richard robert sabine sarah sophie stefan steven susan thomas ursula william wolfgang
""".split()
SURNAMES = """
    anderson becker bernard brown clark davis dubois dupont durand fernández fischer garcia garcía gómez gonzález
    harris hernández hoffmann jackson johnson jones lefebvre leroy lewis lópez martin martínez meyer miller moore
    moreau müller pérez robinson rodríguez sánchez schmidt schneider schulz smith taylor thompson wagner walker
    weber williams wilson
""".split()
STREET_TYPES = "street st avenue ave road rd boulevard blvd lane drive court square terrace highway".split()
TOP_LEVEL_DOMAINS = "com org net edu gov info io co uk de fr es eu".split()
IBAN_COUNTRIES = "at be ch cz de dk es fi fr gb gr ie it lu nl no pl pt se".split()
MONTHS = "January February March April May June July August September October November December".split()
# Prefixes of payment card numbers, private or reserved IP addresses, and toll-free phone numbers.
CARD_ISSUER_PATTERN = r"^(4|5[1-5]|2[2-7]|3[04-8]|6[0245])"
RESERVED_NETWORK_PATTERN = (
    r"^(0|10|127|255|169\.254|172\.(1[6-9]|2[0-9]|3[01])|192\.168)\."
)
TOLL_FREE_PATTERN = r"^8(00|33|44|55|66|77|88)"

TITLE_PATTERN = "Mr|Mrs|Ms|Miss|Dr|Prof|Dear|Herr|Frau|Monsieur|Madame|Señor|Señora"
# Context keywords indicating that the number after them is a non-personal identifier.
NON_PII_CONTEXT_PATTERN = (
    "version|release|build|isbn|order|invoice|serial|tracking|sku|part|timestamp"
)


@dataclass(frozen=True)
class CandidateSpan:
    """A candidate span's text and its lowercased preceding context."""

    value: Column
    before: Column

    @property
    def digits(self) -> Column:
        return F.regexp_replace(self.value, "[^0-9]", "")

    def has_digits(self, min_digits: int, max_digits: int) -> Column:
        return F.length(self.digits).between(min_digits, max_digits)

    def word(self, index: int) -> Column:
        """Return the lowercased alphanumeric token at ``index`` (1 for the first, -1 for the last)."""
        return F.lower(F.element_at(F.split(self.value, r"[^\p{L}0-9]+"), index))

    def follows(self, keyword_pattern: str) -> Column:
        """Check whether ``keyword_pattern`` matches one of the three words before the span."""
        return self.before.rlike(rf"(?U)\b({keyword_pattern})\W++(\w++\W++){{0,2}}\z")


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    ``pattern`` extracts candidates from texts that match the ``hint`` prefilter, and ``votes`` returns the
    labeling functions' votes. A candidate that satisfies ``certain`` is reported regardless of the votes.
    """

    name: str
    pattern: str
    hint: str
    votes: Callable[[CandidateSpan], Sequence[Column]]
    certain: Callable[[CandidateSpan], Column] = lambda span: F.lit(False)


def vote(in_favour: Column | None = None, against: Column | None = None) -> Column:
    """Return +1 if ``in_favour`` is true, else -1 if ``against`` is true, else 0 (abstain)."""
    fallback = F.lit(0) if against is None else F.when(against, -1).otherwise(0)
    return fallback if in_favour is None else F.when(in_favour, 1).otherwise(fallback)


def passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, position: Column) -> Column:
        weighted_digit = F.substr(digits, -position, F.lit(1)).cast("int") * (
            2 - position % 2
        )
        return acc + F.when(weighted_digit > 9, weighted_digit - 9).otherwise(
            weighted_digit
        )

    return (
        F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit) % 10
        == 0
    )


def _binary_vote(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(-1)


def _context_vote(span: CandidateSpan, keyword_pattern: str) -> Column:
    return vote(span.follows(keyword_pattern), span.follows(NON_PII_CONTEXT_PATTERN))


def _email_votes(span: CandidateSpan) -> list[Column]:
    is_role_account = span.value.rlike(
        r"(?i)^(no-?reply|info|support|sales|admin|webmaster)\b"
    )
    return [
        vote(against=is_role_account),
        _binary_vote(span.word(-1).isin(TOP_LEVEL_DOMAINS)),
        _context_vote(span, "e?mail|contact"),
    ]


def _is_valid_ip(span: CandidateSpan) -> Column:
    return F.forall(
        F.split(span.value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _ip_votes(span: CandidateSpan) -> list[Column]:
    return [
        _binary_vote(_is_valid_ip(span)),
        vote(
            against=span.value.rlike(RESERVED_NETWORK_PATTERN)
            | span.value.rlike("[0-9]{4}|[3-9][0-9]{2}")
        ),
        _context_vote(span, "ip|address|host|client|login"),
    ]


def _is_valid_card(span: CandidateSpan, fewest_digits: int = 16) -> Column:
    return F.when(
        span.has_digits(fewest_digits, 19), passes_luhn(span.digits)
    ).otherwise(False)


def _card_votes(span: CandidateSpan) -> list[Column]:
    return [
        _binary_vote(_is_valid_card(span, fewest_digits=13)),
        vote(
            span.value.rlike(
                r"^[0-9]{4}([ -])([0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$"
            )
        ),
        vote(against=~span.value.rlike(CARD_ISSUER_PATTERN)),
        _context_vote(span, "card|visa|mastercard|amex"),
    ]


def _phone_votes(span: CandidateSpan) -> list[Column]:
    return [
        vote(against=~span.has_digits(7, 15)),
        vote(
            span.value.rlike(
                r"^(\+[0-9]{1,3} )?(\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}$"
            )
        ),
        vote(against=span.digits.rlike(TOLL_FREE_PATTERN)),
        _context_vote(span, "phone|tel|telephone|telefon|call|mobile|cell|fax"),
    ]


def _ssn_votes(span: CandidateSpan) -> list[Column]:
    return [
        _binary_vote(~span.value.rlike("^(000|666|9)|-00-|-0000")),
        _context_vote(span, "ssn|social security"),
    ]


def _iban_votes(span: CandidateSpan) -> list[Column]:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.regexp_replace(F.replace(span.value, F.lit(" ")), "^(....)(.*)", "$2$1")
    return [
        _binary_vote(
            F.aggregate(
                F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
                F.lit(0),
                update_mod97,
            )
            == 1
        ),
        vote(against=~F.lower(span.value.substr(1, 2)).isin(IBAN_COUNTRIES)),
        _context_vote(span, "iban|account|konto|compte|cuenta"),
    ]


def _birthdate_votes(span: CandidateSpan) -> list[Column]:
    has_birth_context = span.follows("born|birth|birthday|dob|geboren|née?|nacid[oa]")
    return [
        vote(against=~span.value.rlike("(19|20)[0-9]{2}")),
        _binary_vote(has_birth_context),
    ]


def _address_votes(span: CandidateSpan) -> list[Column]:
    return [
        _binary_vote(span.word(-1).isin(STREET_TYPES)),
        _context_vote(span, "address|lives?|resides?|home"),
    ]


def _name_votes(span: CandidateSpan) -> list[Column]:
    is_given_name = span.word(1).isin(GIVEN_NAMES)
    is_surname = span.word(-1).isin(SURNAMES)
    has_name_context = span.before.rlike(
        rf"(?U)\b({TITLE_PATTERN.lower()}|name is|signed|regards)\W++\z"
    )
    return [
        vote(is_given_name),
        vote(is_surname),
        vote(has_name_context),
        vote(against=~is_given_name & ~has_name_context),
    ]


_DIGIT_PATTERN = "[0-9]"
_EMAIL_LOCAL_PART_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_AT, _DOT = r"[\[(]at[\])]", r"[\[(]dot[\])]"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_MONTH_PATTERN = f"(?:{'|'.join(MONTHS)})"
_DATE_PATTERN = rf"\d\d?[./]\d\d?[./]\d{{4}}|\d{{4}}-\d\d-\d\d|\d\d? {_MONTH_PATTERN} \d{{4}}|{_MONTH_PATTERN} \d\d?, \d{{4}}"


def _with_word_boundaries(pattern: str) -> str:
    return rf"(?=[\p{{Lu}}0-9(])(?<![\p{{L}}0-9-])(?:{pattern})(?![\p{{L}}0-9])"


# This order determines the order of spans in the output.
PII_TYPES = (
    PiiType(
        "email",
        rf"{_EMAIL_LOCAL_PART_PATTERN}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        _email_votes,
        lambda span: F.lit(True),
    ),
    PiiType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _DIGIT_PATTERN,
        _ip_votes,
        _is_valid_ip,
    ),
    PiiType(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        _DIGIT_PATTERN,
        _card_votes,
        _is_valid_card,
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _DIGIT_PATTERN,
        _phone_votes,
        lambda span: span.has_digits(8, 15),
    ),
    # An email address obfuscated with [at] and [dot] to hide it from crawlers.
    PiiType(
        "mailbox",
        rf"{_EMAIL_LOCAL_PART_PATTERN} ?{_AT} ?[\w-]++(?:(?:\.| ?{_DOT} ?)[\w-]++)++",
        _AT,
        _email_votes,
    ),
    # A phone number without a country code.
    PiiType(
        "telephone",
        _with_word_boundaries(r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"),
        _DIGIT_PATTERN,
        _phone_votes,
    ),
    PiiType(
        "ssn", _with_word_boundaries(r"\d{3}-\d\d-\d{4}"), _DIGIT_PATTERN, _ssn_votes
    ),
    PiiType(
        "iban",
        _with_word_boundaries(
            r"[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?"
        ),
        _DIGIT_PATTERN,
        _iban_votes,
    ),
    PiiType(
        "birthdate",
        _with_word_boundaries(_DATE_PATTERN),
        _DIGIT_PATTERN,
        _birthdate_votes,
    ),
    PiiType(
        "address",
        _with_word_boundaries(rf"\d{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}"),
        _DIGIT_PATTERN,
        _address_votes,
    ),
    PiiType(
        "name",
        _with_word_boundaries(
            rf"(?!(?:{TITLE_PATTERN}) ){_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}"
        ),
        " ",
        _name_votes,
    ),
)
