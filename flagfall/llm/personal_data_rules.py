"""PII detection rules: regexes that generate candidate spans, and labeling functions that vote on them.

The expressions read a candidate's ``kind``, its ``value``, and the text ``before`` and ``after`` it.
All patterns use Java regex syntax. They use possessive quantifiers and match only from the start of a
run of their characters, so very long words take linear time and can't overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    coalesce,
    col,
    floor,
    forall,
    length,
    lit,
    log2,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substring_index,
    transform,
    when,
)

# Fixed-format kinds. A match that passes validation is treated as PII regardless of the votes.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Keywords that suggest PII when they precede a candidate of the given kind.
CONTEXT_KEYWORDS = {
    "address": "address|lives at|living at|resides at|ship to|deliver to|adresse|dirección",
    "secret": "password|passwd|pwd|passphrase|secret|token|key|apikey|bearer|credentials?",
    "identifier": "phone|tel|mobile|fax|call|ssn|social security|passport|account|iban|born|birth",
    "name": "mr|mrs|ms|miss|dr|prof|dear|herr|frau|mme|sr|sra|name|named|signed|contact|regards|sincerely",
    "email": "mail|email|contact|write",
    "ip": "ip|host|client|login",
    "card": "card|visa|mastercard|amex",
    "phone": "phone|tel|mobile|fax|call",
}

# Kinds with ambiguous formats, which are left to the classifier. The first matching pattern takes precedence.
PROPOSAL_PATTERNS = {
    "address": r"[0-9]{1,5}+(?: \p{Lu}\p{Ll}++){2,4}+",
    "secret": r"(?=[A-Za-z_-]*+[0-9]|A[KS]IA[A-Z]{16})(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{8,}+",
    "identifier": r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,12}",
    "name": rf"(?=\p{{Lu}})(?!(?i:{CONTEXT_KEYWORDS['name']}) )\p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++){{1,3}}+",
}

# Keywords that suggest the following number or name identifies an object rather than a person.
NON_PII_KEYWORDS = "the|version|isbn|doi|sku|order|invoice|commit|checksum|sha|md5|model|chapter|page|figure|item"

# Formats of well-known access keys, social security numbers and North American phone numbers.
KNOWN_FORMATS = (
    r"A[KS]IA[0-9A-Z]{16}|(?:gh[pousr]_|sk_live_|sk-|xox[abprs]-|AIza)[A-Za-z0-9_-]{16,}"
    r"|[0-9]{3}-[0-9]{2}-[0-9]{4}|(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
)

# Decimals, year ranges, a single repeated character, and a repeated word.
FALSE_POSITIVE_FORMATS = (
    r"[0-9]++\.[0-9]++|[12][0-9]{3}-[12][0-9]{3}|(.)\1++|(\p{L}++) \2(?: .*)?"
)

# Gazetteers: common given names and surnames, street types, and words in the names of public entities.
GIVEN_NAMES = """
    ahmed alice ana andrea anna antonio barbara carlos carmen charles daniel david elena elizabeth emily emma
    fatima françois hans isabel james jane jean jennifer john josé juan julia jürgen klaus laura linda luis
    maria marie mary michael mohammed olga patricia paul pedro peter pierre priya richard robert sarah sofia
    sophie stefan susan thomas ursula wei william
""".split()
SURNAMES = """
    anderson becker bernard brown chen davis doe dubois durand fernández fischer garcia garcía gonzález ivanov
    johnson jones khan kim kumar lee lópez martin martínez meyer miller moreau müller nguyen patel petit
    rodríguez rossi sánchez schmidt schneider silva singh smith taylor wagner wang weber williams wilson
""".split()
STREET_WORDS = "ave avenue blvd boulevard court drive lane place rd road square st strasse street terrace way".split()
PUBLIC_WORDS = """
    airport association bank center city college company corporation county department foundation hospital
    inc institute kingdom library licence license ltd ministry museum national press public republic school
    society states university
""".split()


def is_valid() -> Column:
    """Return whether a match of a base kind passes validation, or null for other kinds."""
    kind, value = col("kind"), col("value")
    digits = regexp_replace(value, "[^0-9]", "")
    octet_pattern = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_terms = transform(
        regexp_extract_all(reverse(digits), lit("[0-9]"), 0), luhn_term
    )
    return (
        when(kind == "email", True)
        .when(
            kind == "ip",
            forall(split(value, r"\."), lambda octet: matches(octet, octet_pattern)),
        )
        .when(
            kind == "card",
            aggregate(luhn_terms, lit(0), lambda acc, term: acc + term) % 10 == 0,
        )
        .when(kind == "phone", length(digits).between(10, 15))
    )


def votes() -> dict[str, Column]:
    """Return each labeling function's vote by name: 1 for PII, -1 for non-PII, 0 to abstain."""
    kind = col("kind")
    value = col("value")
    before = lower("before")
    words = split(lower(value), " ")

    def vote(label: int, condition: Column) -> Column:
        return when(condition, label).otherwise(0)

    def has_word_in(gazetteer: list[str]) -> Column:
        return arrays_overlap(words, split(lit(" ".join(gazetteer)), " "))

    # Allow up to two short words between the keyword and the value, as in "call me at".
    gap_pattern = r"(?: \p{L}{1,6}){0,2}\P{L}*+\z"
    keyword_matches = [
        when(kind == name, before.rlike(rf"(?<!\p{{L}})(?:{keywords}){gap_pattern}"))
        for name, keywords in CONTEXT_KEYWORDS.items()
    ]
    return {
        "known_format": vote(1, coalesce("valid", matches(value, KNOWN_FORMATS))),
        "decoy_format": vote(
            -1, coalesce(~col("valid"), matches(value, FALSE_POSITIVE_FORMATS))
        ),
        "given_name": vote(1, (kind == "name") & has_word_in(GIVEN_NAMES)),
        "surname": vote(1, (kind == "name") & has_word_in(SURNAMES)),
        "street_word": vote(1, (kind == "address") & has_word_in(STREET_WORDS)),
        "public_word": vote(-1, has_word_in(PUBLIC_WORDS)),
        "personal_context": vote(1, coalesce(*keyword_matches)),
        "impersonal_context": vote(
            -1, before.rlike(rf"(?<!\p{{L}})(?:{NON_PII_KEYWORDS})[ :#]++\z")
        ),
    }


def features() -> list[Column]:
    """Return the classifier's non-vote features: word shape, length bucket, first and last words, and adjacent words."""
    value = col("value")
    shape = value
    for pattern, symbol in (
        (r"\p{Ll}++", "a"),
        (r"\p{Lu}++", "A"),
        ("[0-9]++", "9"),
        ("[aA9]{4,}+", "x"),
    ):
        shape = regexp_replace(shape, pattern, symbol)
    return [
        shape,
        floor(2 * log2(length(value))),
        lower(substring_index(value, " ", 1)),
        lower(substring_index(value, " ", -1)),
        regexp_extract(lower("before"), r"(\p{L}++)\P{L}*+\z", 1),
        regexp_extract(lower("after"), r"\p{L}++", 0),
    ]


def matches(value: Column, pattern: str) -> Column:
    return value.rlike(rf"\A(?:{pattern})\z")
